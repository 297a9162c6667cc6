WITH years AS (
    SELECT trading_year, fuel_type, sum(generation_kwh) / 1e6 AS total_gwh,
        count(DISTINCT trading_date)::INT AS days
    FROM facts GROUP BY ALL
)
SELECT y.*, p.total_gwh AS previous_gwh,
    100 * (y.total_gwh / nullif(p.total_gwh, 0) - 1) AS change_pct
FROM years y LEFT JOIN years p ON p.fuel_type = y.fuel_type AND p.trading_year = y.trading_year - 1

SELECT *, round(100 * renewable_kwh / nullif(total_kwh, 0), 2) AS renewable_pct
FROM (
    SELECT trading_month, sum(generation_kwh) AS total_kwh, sum(renewable_kwh) AS renewable_kwh
    FROM facts GROUP BY ALL
)

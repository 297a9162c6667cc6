SELECT fuel_type, season, kwh / 1e6 AS total_gwh, days,
    100 * kwh / nullif(sum(kwh) OVER (PARTITION BY fuel_type), 0) AS share_pct
FROM (
    SELECT fuel_type, season, sum(generation_kwh) AS kwh, count(DISTINCT trading_date)::INT AS days
    FROM facts GROUP BY ALL
)
QUALIFY round(kwh, 3) = max(round(kwh, 3)) OVER (PARTITION BY fuel_type)

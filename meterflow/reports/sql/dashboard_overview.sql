SELECT sum(generation_kwh) / 1e6 AS total_gwh,
    min(trading_date) AS first_date, max(trading_date) AS last_date,
    count(DISTINCT trading_month)::INT AS months,
    (SELECT avg(pct) FROM (
        SELECT round(100 * sum(renewable_kwh) / nullif(sum(generation_kwh), 0), 2) AS pct
        FROM facts GROUP BY trading_month
    )) AS avg_renewable_pct,
    100 * sum(renewable_kwh) / nullif(sum(generation_kwh), 0) AS weighted_renewable_pct
FROM facts

WITH months AS (
    SELECT trading_month, sum(generation_kwh) AS kwh, sum(renewable_kwh) AS renewable,
        sum(if(fuel_type = 'Wind', generation_kwh, 0)) AS wind
    FROM facts GROUP BY ALL
)
SELECT m.trading_month, count(*)::INT AS window_months, sum(w.kwh) / 1e6 AS window_gwh,
    100 * sum(w.renewable) / nullif(sum(w.kwh), 0) AS renewable_pct,
    100 * sum(w.wind) / nullif(sum(w.kwh), 0) AS wind_pct
FROM months m
JOIN months w ON m.trading_month::INT - w.trading_month::INT BETWEEN 0 AND 99
GROUP BY ALL

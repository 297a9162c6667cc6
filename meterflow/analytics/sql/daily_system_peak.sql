WITH periods AS (
    SELECT trading_date, trading_period, sum(generation_kwh) AS kwh, sum(renewable_kwh) AS green,
        avg(sum(generation_kwh)) OVER (PARTITION BY trading_date) AS mean_kwh
    FROM facts GROUP BY trading_date, trading_period
)
SELECT trading_date, trading_period AS peak_period, kwh / 500 AS peak_mw, mean_kwh / 500 AS mean_mw,
    mean_kwh / nullif(kwh, 0) AS load_factor, 100 * green / nullif(kwh, 0) AS peak_renewable_pct
FROM periods
QUALIFY row_number() OVER (
    PARTITION BY trading_date ORDER BY round(kwh, 3) DESC, trading_period
) = 1

SELECT *, 100 * sum(raw_rows) OVER (PARTITION BY trading_month ORDER BY lag_months)
    / sum(raw_rows) OVER (PARTITION BY trading_month) AS arrived_pct
FROM (
    SELECT trading_month,
        date_diff('month', trading_date, timezone('UTC', landed_at)::DATE)::INT AS lag_months,
        count(*) AS raw_rows, count(DISTINCT file_name) AS files, count(DISTINCT gen_code) AS units
    FROM raw_rows WHERE trading_date IS NOT NULL GROUP BY ALL
)

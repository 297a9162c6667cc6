WITH grid AS (
    SELECT fuel_type, strftime(unnest(generate_series(
        (SELECT date_trunc('month', min(trading_date)) FROM facts),
        (SELECT max(trading_date) FROM facts),
        INTERVAL 1 MONTH
    )), '%Y%m') AS trading_month
    FROM (SELECT DISTINCT fuel_type FROM facts)
),
totals AS (
    SELECT trading_month, fuel_type, coalesce(sum(generation_kwh), 0) / 1e6 AS total_gwh
    FROM grid LEFT JOIN facts USING (trading_month, fuel_type)
    GROUP BY ALL
)
SELECT *,
    100 * total_gwh / nullif(sum(total_gwh) OVER (PARTITION BY trading_month), 0) AS share_pct,
    100 * total_gwh / nullif(lag(total_gwh) OVER (PARTITION BY fuel_type ORDER BY trading_month), 0)
        AS pct_of_previous
FROM totals

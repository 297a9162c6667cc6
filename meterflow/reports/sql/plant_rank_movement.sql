WITH ranked AS (
    SELECT trading_month, site_code, fuel_type, sum(generation_kwh) AS total_kwh,
        (rank() OVER (PARTITION BY trading_month ORDER BY round(total_kwh, 3) DESC))::INT
            AS monthly_rank
    FROM facts
    GROUP BY trading_month, site_code, fuel_type
)
SELECT now.*,
    was.monthly_rank AS previous_rank,
    was.monthly_rank - now.monthly_rank AS places_gained,
    (
        SELECT min(past.monthly_rank) FROM ranked AS past
        WHERE past.site_code IS NOT DISTINCT FROM now.site_code
            AND past.fuel_type = now.fuel_type AND past.trading_month <= now.trading_month
    ) AS best_rank
FROM ranked AS now
LEFT JOIN ranked AS was
    ON was.site_code IS NOT DISTINCT FROM now.site_code AND was.fuel_type = now.fuel_type
    AND strptime(was.trading_month, '%Y%m') + INTERVAL 1 MONTH = strptime(now.trading_month, '%Y%m')

SELECT *,
    (rank() OVER (PARTITION BY trading_month ORDER BY round(total_kwh, 3) DESC))::INT
        AS monthly_rank
FROM (
    SELECT trading_month, site_code, fuel_type, sum(generation_kwh) AS total_kwh
    FROM facts GROUP BY ALL
)

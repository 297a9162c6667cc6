WITH batch AS (
    SELECT * FROM csv_staged
    WHERE landed_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' AND trading_month = '202403'
    QUALIFY row_number() OVER (
        PARTITION BY trading_date, trading_period, gen_code ORDER BY generation_kwh DESC, fuel_type
    ) = 1
)
SELECT ['Summer', 'Autumn', 'Winter', 'Spring'][month(trading_date) % 12 // 3 + 1] AS season,
    fuel_type, sum(generation_kwh) AS total_kwh, round(total_kwh / 1e6, 4) AS total_gwh,
    count(DISTINCT trading_date) AS days
FROM (FROM facts ANTI JOIN batch USING (trading_date) UNION ALL BY NAME FROM batch)
GROUP BY 1, 2

WITH batch AS (FROM raw_staged WHERE trading_date BETWEEN '2024-02-01' AND '2024-04-30')
SELECT trading_date, fuel_type, count(*) AS row_count, sum(generation_kwh) AS total_kwh
FROM (FROM staged_readings ANTI JOIN batch USING (trading_date) UNION ALL BY NAME FROM batch)
GROUP BY ALL

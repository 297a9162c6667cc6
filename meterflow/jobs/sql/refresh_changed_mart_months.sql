WITH batch AS (FROM raw_facts WHERE trading_date BETWEEN '2024-03-01' AND '2024-04-30')
SELECT trading_month, fuel_type, sum(generation_kwh) AS total_kwh,
    count(DISTINCT gen_code) AS active_generators,
    trading_month IN (SELECT trading_month FROM batch) AS refreshed
FROM (FROM facts ANTI JOIN batch USING (trading_date) UNION ALL BY NAME FROM batch)
GROUP BY trading_month, fuel_type

SELECT trading_month, fuel_type, sum(generation_kwh) AS total_kwh,
    round(total_kwh / 1e6, 4) AS total_gwh, count(DISTINCT gen_code) AS active_generators
FROM csv_facts
WHERE trading_date BETWEEN '2018-01-01' AND '2026-02-28'
GROUP BY trading_month, fuel_type

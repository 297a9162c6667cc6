SELECT trading_month, fuel_type, sum(generation_kwh) AS total_kwh,
    round(total_kwh / 1e6, 4) AS total_gwh, count(DISTINCT gen_code) AS active_generators
FROM facts
GROUP BY trading_month, fuel_type

SELECT trading_date, fuel_type, count(*) AS row_count, count(DISTINCT gen_code) AS units,
    sum(generation_kwh) AS total_kwh
FROM raw_staged
GROUP BY ALL

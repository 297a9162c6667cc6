SELECT trading_date, count(*) AS fact_rows, count(DISTINCT gen_code) AS units,
    sum(generation_kwh) AS total_kwh
FROM all_facts
WHERE origin = if(trading_date BETWEEN '2024-02-01' AND '2024-03-31', 'raw', 'staged')
GROUP BY ALL

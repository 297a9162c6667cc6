SELECT trading_date, count(*) AS fact_rows, count(*) - count(gen_code) AS null_unit_rows,
    sum(renewable_kwh) AS renewable_kwh, sum(generation_kwh) AS total_kwh
FROM raw_facts
WHERE trading_date BETWEEN '2018-01-01' AND '2026-02-28'
GROUP BY ALL

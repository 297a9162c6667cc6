SELECT trading_date, trading_period, gen_code,
    max(generation_kwh) FILTER (NOT contains(file_name, '_rev')) AS old_kwh,
    max(generation_kwh) AS new_kwh
FROM raw_staged
GROUP BY ALL
HAVING old_kwh IS DISTINCT FROM new_kwh

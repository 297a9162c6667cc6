SELECT code AS clean_code, count(*) AS raw_rows, count(DISTINCT fuel_code) AS spellings,
    count(DISTINCT gen_code) AS units, sum(len(valid))::BIGINT AS readings,
    coalesce(sum(list_sum(valid)), 0) AS total_kwh
FROM raw_rows
WHERE fuel IS NULL
GROUP BY ALL

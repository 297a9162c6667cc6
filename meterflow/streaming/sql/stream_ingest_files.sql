SELECT file_name, count(*) - count(first_bad_period) AS accepted_rows,
    count(first_bad_period) AS rejected_rows,
    coalesce(sum(len(valid)) FILTER (first_bad_period IS NULL), 0)::BIGINT AS readings,
    coalesce(sum(list_sum(valid)) FILTER (first_bad_period IS NULL), 0) AS total_kwh
FROM csv_rows
WHERE version_no = 1
GROUP BY ALL

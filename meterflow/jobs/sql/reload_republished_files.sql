SELECT v.file_name, v.versions::INT AS versions,
    count(*) FILTER (r.version_no = 1) AS old_rows,
    count(*) FILTER (r.version_no = r.versions) AS new_rows,
    coalesce(sum(list_sum(valid)) FILTER (r.version_no = 1), 0) AS old_kwh,
    coalesce(sum(list_sum(valid)) FILTER (r.version_no = r.versions), 0) AS new_kwh
FROM file_versions v
LEFT JOIN csv_rows r ON r.file_name = v.file_name AND first_bad_period IS NULL
WHERE v.version_no = 1
GROUP BY ALL

WITH months AS (
    SELECT strftime(first_day, '%Y%m') AS trading_month,
        trading_month || '_Generation_MD.csv' AS expected_file
    FROM generate_series(DATE '2018-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) span(first_day)
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM source_files WHERE file_name = expected_file)::INT AS versions,
        (SELECT count(*) FROM split_lines WHERE file_name = expected_file AND version_no = 1)
            AS data_lines,
        (SELECT count(*) FROM staged_readings s WHERE s.trading_month = m.trading_month)
            AS staged_rows,
        (SELECT count(DISTINCT trading_date) FROM staged_readings s
            WHERE s.trading_month = m.trading_month)::INT AS staged_days
    FROM months m
)
SELECT *, CASE WHEN staged_rows > 0 THEN 'staged' WHEN data_lines > 0 THEN 'landed'
    WHEN versions > 0 THEN 'empty_file' ELSE 'missing' END AS status
FROM counted

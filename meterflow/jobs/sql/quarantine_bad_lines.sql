SELECT file_name, line_text, if(first_bad_period IS NULL, 'bad_date', 'bad_number') AS reason,
    first_bad_period::INT AS first_bad_period
FROM csv_rows
WHERE version_no = 1 AND (first_bad_period IS NOT NULL OR trading_date IS NULL)

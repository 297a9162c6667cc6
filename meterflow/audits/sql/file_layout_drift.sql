WITH lines AS (
    SELECT file_id, line_no,
        regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fields
    FROM file_lines WHERE line_text <> ''
),
headers AS (
    SELECT v.file_id, file_name,
        ['site_code', 'poc_code', 'nwk_code', 'gen_code', 'fuel_code', 'tech_code', 'trading_date']
            || ['tp' || p FOR p IN range(1, 51)] AS expected,
        [lower(regexp_replace(f, '^[\s\pZ"\x{FEFF}]+|[\s\pZ"]+$', '', 'g'))
            FOR f IN coalesce(fields, [])] AS found
    FROM file_versions v LEFT JOIN lines l ON l.file_id = v.file_id AND line_no = 1
    WHERE version_no = 1
)
SELECT file_name, len(found)::INT AS header_fields,
    len([e FOR e IN expected IF NOT list_contains(found, e)])::INT AS missing_columns,
    len([f FOR f IN found IF NOT list_contains(expected, f)])::INT AS extra_columns,
    len(list_filter(found, lambda f, i: list_position(expected, f) <> i))::INT AS misplaced_columns,
    count(fields) AS data_lines,
    count(*) FILTER (len(fields) < len(found)) AS short_lines,
    count(*) FILTER (len(fields) > len(found)) AS long_lines
FROM headers h LEFT JOIN lines l ON l.file_id = h.file_id AND line_no <> 1
GROUP BY file_name, expected, found

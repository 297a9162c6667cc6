SELECT s.file_id, s.file_name,
    CASE WHEN v.version_no = 1 THEN 'landed' WHEN v.version_no > 1 THEN 'already_landed'
        ELSE 'ignored' END AS outcome,
    count(l.line_text) AS line_count,
    coalesce(sum(length(l.line_text)), 0)::BIGINT AS char_count
FROM source_files s
LEFT JOIN file_versions v ON v.file_id = s.file_id
LEFT JOIN file_lines l ON l.file_id = s.file_id AND v.version_no = 1
GROUP BY ALL

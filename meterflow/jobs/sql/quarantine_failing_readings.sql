SELECT * EXCLUDE (failed), array_to_string(failed, ',') AS failed_checks
FROM checked_corrections
WHERE failed <> []

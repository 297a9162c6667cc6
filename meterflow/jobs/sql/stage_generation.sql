SELECT * EXCLUDE (origin, file_name, landed_at)
FROM raw_staged
WHERE trading_date BETWEEN '2018-01-01' AND '2026-02-28'

WITH accepted AS (
    SELECT file_name, count(*) AS raw_rows
    FROM csv_rows WHERE version_no = 1 AND first_bad_period IS NULL GROUP BY ALL
),
credited AS (
    SELECT file_name, count(*) AS readings, count(*) FILTER (place = 1) AS fact_rows,
        sum(generation_kwh) FILTER (place = 1) AS fact_kwh
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trading_date, trading_period, gen_code
            ORDER BY generation_kwh DESC, landed_at, file_name
        ) AS place
        FROM csv_staged
    ) GROUP BY ALL
)
SELECT file_name, published_at AS landed_at, coalesce(raw_rows, 0) AS raw_rows,
    coalesce(readings, 0) AS readings, coalesce(fact_rows, 0) AS fact_rows,
    coalesce(fact_kwh, 0) AS fact_kwh
FROM file_versions LEFT JOIN accepted USING (file_name) LEFT JOIN credited USING (file_name)
WHERE version_no = 1

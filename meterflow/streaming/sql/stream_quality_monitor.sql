SELECT *, failing_rows > 0 OR unknown_rows > 0.01 * row_count AS alert
FROM (
    SELECT received_date, count(*) AS row_count, count(*) FILTER (failed <> []) AS failing_rows,
        count(*) FILTER (fuel_type = 'Unknown') AS unknown_rows,
        max(received_date - trading_date)::INT AS max_delay_days
    FROM (SELECT *, timezone('UTC', received_at)::DATE AS received_date FROM checked_corrections)
    GROUP BY ALL
)

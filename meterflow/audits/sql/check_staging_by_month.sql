SELECT *, row_count >= 1000 AND distinct_periods >= 48 AND unknown_rows <= 0.01 * row_count
    AND null_unit_rows = 0 AS passed
FROM (
    SELECT trading_month, count(*) AS row_count,
        count(DISTINCT trading_period)::INT AS distinct_periods,
        count(*) FILTER (fuel_type = 'Unknown') AS unknown_rows,
        count(*) - count(gen_code) AS null_unit_rows
    FROM raw_staged GROUP BY ALL
)

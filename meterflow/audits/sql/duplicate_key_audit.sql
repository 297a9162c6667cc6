WITH repeated AS (
    SELECT trading_month, gen_code, count(*) AS copies, max(generation_kwh) AS kept,
        sum(generation_kwh) AS staged,
        CASE WHEN count(DISTINCT poc_code) > 1 THEN 'several_points'
            WHEN count(DISTINCT generation_kwh) > 1 THEN 'revised' ELSE 'repeated' END AS cause
    FROM staged_readings
    GROUP BY trading_month, trading_date, trading_period, gen_code
    HAVING copies > 1
)
SELECT trading_month, gen_code, cause, count(*) AS key_count,
    sum(copies - 1)::BIGINT AS dropped_rows, sum(kept) AS kept_kwh, sum(staged) AS staged_kwh
FROM repeated
GROUP BY ALL

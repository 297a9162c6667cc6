WITH reported AS (SELECT DISTINCT gen_code, trading_date FROM staged_readings),
expected AS (
    SELECT gen_code, trading_date
    FROM (SELECT DISTINCT trading_date FROM reported)
    JOIN (SELECT gen_code, first_date FROM plants) ON trading_date >= first_date
),
marked AS (
    SELECT e.*, r.gen_code IS NULL AS missed,
        count(r.gen_code) OVER (PARTITION BY e.gen_code ORDER BY e.trading_date) AS reports_so_far
    FROM expected e
    LEFT JOIN reported r ON r.gen_code = e.gen_code AND r.trading_date = e.trading_date
)
SELECT gen_code, min(trading_date) AS gap_start, max(trading_date) AS gap_end,
    count(*)::INT AS missed_dates,
    max(trading_date) = (SELECT max(trading_date) FROM reported) AS still_silent
FROM marked
WHERE missed
GROUP BY gen_code, reports_so_far

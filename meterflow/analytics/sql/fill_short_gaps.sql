WITH pairs AS (
    SELECT gen_code, trading_date, trading_period AS p0, generation_kwh AS y0,
        lead(trading_period) OVER same_day AS p1, lead(generation_kwh) OVER same_day AS y1
    FROM timed_facts WHERE origin = 'raw' AND gen_code IS NOT NULL
    WINDOW same_day AS (PARTITION BY gen_code, trading_date ORDER BY trading_period)
)
SELECT gen_code, trading_date, p::INT AS trading_period, p1 - p0 - 1 AS hole_periods,
    (y0 * (p1 - p) + y1 * (p - p0)) / (p1 - p0) AS estimated_kwh
FROM (SELECT *, unnest(range(p0 + 1, p1)) AS p FROM pairs WHERE p1 - p0 <= 5)

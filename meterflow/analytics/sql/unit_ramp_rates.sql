WITH readings AS (FROM timed_facts WHERE origin = 'staged'),
steps AS (
    SELECT b.gen_code, b.trading_month, b.generation_kwh - a.generation_kwh AS step
    FROM readings a JOIN readings b ON b.gen_code = a.gen_code
        AND b.trading_date = a.next_date AND b.trading_period = a.next_period
)
SELECT gen_code, trading_month, count(*) AS step_count, max(greatest(step, 0)) AS max_rise_kwh,
    max(greatest(-step, 0)) AS max_fall_kwh, avg(abs(step)) AS mean_abs_step_kwh
FROM steps
GROUP BY ALL

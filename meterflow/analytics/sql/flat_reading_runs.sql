WITH marked AS (
    SELECT *, (trading_date, trading_period, generation_kwh) IS DISTINCT FROM
        lag((next_date, next_period, generation_kwh))
            OVER (PARTITION BY gen_code ORDER BY trading_date, trading_period) AS starts
    FROM timed_facts WHERE origin = 'raw' AND gen_code IS NOT NULL
),
numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY gen_code ORDER BY trading_date, trading_period) AS run
    FROM marked
)
SELECT gen_code, min(trading_date) AS start_date,
    first(trading_period ORDER BY trading_date, trading_period) AS start_period,
    max(trading_date) AS end_date,
    last(trading_period ORDER BY trading_date, trading_period) AS end_period,
    count(*)::INT AS periods, generation_kwh, if(generation_kwh = 0, 'idle', 'stuck') AS kind
FROM numbered
GROUP BY gen_code, run, generation_kwh
HAVING count(*) >= 6

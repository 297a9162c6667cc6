WITH RECURSIVE passes AS (
    SELECT gen_code, count(*) AS readings, 0 AS passes_done, list(generation_kwh) AS remaining
    FROM facts WHERE gen_code IS NOT NULL AND generation_kwh > 0 GROUP BY gen_code
    UNION ALL
    SELECT gen_code, readings, passes_done + 1, [kwh FOR kwh IN remaining IF kwh <= bound]
    FROM (
        SELECT *, list_avg(remaining) + 3 * list_stddev_pop(remaining) + 0.001 AS bound FROM passes
    )
    WHERE passes_done < 10 AND list_max(remaining) > bound
)
SELECT gen_code, readings, readings - len(remaining) AS removed, passes_done AS rounds,
    list_avg(remaining) AS mean_kwh, list_max(remaining) AS max_kwh
FROM passes
QUALIFY passes_done = max(passes_done) OVER (PARTITION BY gen_code)

WITH readings AS (
    SELECT trading_date, max(generation_kwh) FILTER (origin = 'staged') AS was,
        max(generation_kwh) FILTER (origin = 'raw') AS becomes
    FROM all_facts WHERE origin IN ('staged', 'raw')
    GROUP BY trading_date, trading_period, gen_code
)
SELECT trading_date, count(*) FILTER (was IS NULL) AS added,
    count(*) FILTER (becomes IS NULL) AS removed, count(*) FILTER (becomes > was) AS raised,
    count(*) FILTER (becomes < was) AS lowered, count(*) FILTER (becomes = was) AS unchanged,
    sum(was) AS old_kwh, sum(becomes) AS new_kwh
FROM readings
GROUP BY ALL
HAVING count(was) > 0 AND count(becomes) > 0

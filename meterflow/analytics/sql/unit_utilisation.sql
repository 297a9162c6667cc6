WITH capacities AS (
    SELECT gen_code,
        list(generation_kwh ORDER BY generation_kwh)[ceil(0.99 * count(*))::BIGINT] AS capacity_kwh
    FROM facts GROUP BY gen_code
)
SELECT gen_code, trading_year, count(*) AS readings, capacity_kwh,
    100 * avg((generation_kwh > 0)::INT) AS running_pct,
    100 * avg(generation_kwh) / nullif(capacity_kwh, 0) AS utilisation_pct
FROM facts JOIN capacities USING (gen_code)
GROUP BY gen_code, trading_year, capacity_kwh

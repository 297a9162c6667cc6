WITH pairs AS (
    SELECT strftime(trading_date, '%Y%m') AS trading_month,
        old.generation_kwh AS old_kwh, old.renewable_kwh AS old_renewable,
        old.origin IS NULL AS is_new, late.generation_kwh > old.generation_kwh AS is_raised,
        late.generation_kwh <= old.generation_kwh AS is_ignored,
        if(is_new OR is_raised, late.generation_kwh, old.generation_kwh) AS new_kwh,
        if(is_new OR is_raised, late.renewable_kwh, old.renewable_kwh) AS new_renewable
    FROM facts AS old FULL JOIN late_facts AS late USING (trading_date, trading_period, gen_code)
)
SELECT trading_month,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (is_raised) AS raised,
    count(*) FILTER (is_ignored) AS ignored,
    coalesce(sum(old_kwh), 0) AS old_kwh,
    sum(new_kwh) AS new_kwh,
    100 * sum(old_renewable) / nullif(sum(old_kwh), 0) AS old_renewable_pct,
    100 * sum(new_renewable) / nullif(sum(new_kwh), 0) AS new_renewable_pct
FROM pairs
GROUP BY ALL

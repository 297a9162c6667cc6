SELECT trading_date, trading_period, gen_code, site_code, fuel_type, tech_code, generation_kwh,
    CASE WHEN origin = 'staged' THEN 'kept' WHEN count(*) OVER same_key = 1 THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM all_facts
WHERE origin IN ('staged', 'late')
WINDOW same_key AS (PARTITION BY trading_date, trading_period, gen_code)
QUALIFY row_number() OVER (same_key ORDER BY generation_kwh DESC, origin = 'staged' DESC) = 1

WITH readings AS (
    SELECT trading_month, gen_code, max(generation_kwh) AS kept,
        first(generation_kwh ORDER BY landed_at DESC, generation_kwh DESC) AS latest
    FROM raw_staged WHERE gen_code IS NOT NULL
    GROUP BY trading_month, trading_date, trading_period, gen_code
)
SELECT trading_month, gen_code, count(*) AS overstated_keys, sum(kept) AS kept_kwh,
    sum(latest) AS latest_kwh
FROM readings
WHERE kept > latest
GROUP BY ALL

WITH kept AS (
    FROM staged_readings
    QUALIFY row_number() OVER (
        PARTITION BY trading_date, trading_period, gen_code, poc_code
        ORDER BY generation_kwh DESC, nwk_code NULLS LAST
    ) = 1
),
points AS (
    SELECT trading_month, nwk_code, poc_code, sum(generation_kwh) AS total_kwh,
        count(DISTINCT gen_code) AS units, max(period_kwh) / 500 AS peak_mw
    FROM (
        SELECT *, sum(generation_kwh)
            OVER (PARTITION BY trading_date, trading_period, nwk_code, poc_code) AS period_kwh
        FROM kept
    )
    GROUP BY ALL
)
SELECT *, 100 * total_kwh / nullif(sum(total_kwh) OVER (PARTITION BY trading_month, nwk_code), 0)
    AS network_share_pct
FROM points

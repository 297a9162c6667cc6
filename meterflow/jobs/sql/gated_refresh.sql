WITH staged AS (FROM raw_staged WHERE trading_month = '202403'),
kept AS (FROM raw_facts WHERE trading_month = '202403'),
units AS (
    FROM day_states
    WHERE origin = 'raw' AND trading_date BETWEEN '2024-03-01' AND '2024-03-31'
    QUALIFY trading_date = max(trading_date) OVER (PARTITION BY gen_code)
),
built(layer, asset, row_count, failed_checks) AS (
    SELECT 1, 'stg_generation', count(*),
        (count(*) > count(gen_code))::INT + (count(*) < 1000)::INT
        + (count(DISTINCT trading_period) < 48)::INT
        + (count(*) FILTER (fuel_type = 'Unknown') > 0.01 * count(*))::INT
    FROM staged
    UNION ALL SELECT 2, 'fct_generation', count(*), (count(*) > count(gen_code))::INT FROM kept
    UNION ALL SELECT 2, 'dim_plant', count(*), (count(*) > count(site_code))::INT FROM units
    UNION ALL SELECT 3, 'mart_generation_monthly', count(DISTINCT fuel_type), 0 FROM kept
    UNION ALL SELECT 3, 'mart_renewable_ratio', count(DISTINCT trading_month), 0 FROM kept
    UNION ALL SELECT 3, 'mart_plant_ranking', count(DISTINCT [site_code, fuel_type]), 0 FROM kept
    UNION ALL SELECT 3, 'mart_seasonal_pattern', count(DISTINCT fuel_type), 0 FROM kept
),
gated AS (
    SELECT *, EXISTS (FROM built e WHERE e.layer < built.layer AND e.failed_checks > 0) AS skipped
    FROM built
)
SELECT asset,
    CASE WHEN skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, failed_checks) AS failed_checks
FROM gated

WITH runs(run_no, cutoff) AS (VALUES (1, TIMESTAMPTZ '2025-01-01 00:00:00Z'), (2, 'infinity')),
staged AS (
    FROM runs JOIN raw_staged ON landed_at < cutoff
    WHERE trading_date BETWEEN '2018-01-01' AND '2026-02-28'
),
kept AS (
    SELECT *, generation_kwh AS kwh FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY run_no, trading_date, trading_period, gen_code
        ORDER BY generation_kwh DESC, fuel_type, site_code NULLS LAST
    ) = 1
),
stored(run_no, asset, kwh) AS (
    SELECT run_no, 'generation_raw', NULL::DOUBLE FROM runs JOIN generation_raw ON landed_at < cutoff
    UNION ALL SELECT run_no, 'stg_generation', generation_kwh FROM staged
    UNION ALL SELECT run_no, 'fct_generation', kwh FROM kept
    UNION ALL SELECT run_no, 'dim_plant', NULL FROM kept
        WHERE gen_code IS NOT NULL GROUP BY run_no, gen_code
    UNION ALL SELECT run_no, 'mart_generation_monthly', sum(kwh) FROM kept
        GROUP BY run_no, trading_month, fuel_type
    UNION ALL SELECT run_no, 'mart_renewable_ratio', sum(kwh) FROM kept
        GROUP BY run_no, trading_month
    UNION ALL SELECT run_no, 'mart_plant_ranking', sum(kwh) FROM kept
        GROUP BY run_no, trading_month, site_code, fuel_type
    UNION ALL SELECT run_no, 'mart_seasonal_pattern', sum(kwh) FROM kept
        GROUP BY run_no, month(trading_date) % 12 // 3, fuel_type
),
assets(layer, asset) AS (
    VALUES ('raw', 'generation_raw'), ('staging', 'stg_generation'), ('core', 'fct_generation'),
        ('core', 'dim_plant'), ('marts', 'mart_generation_monthly'),
        ('marts', 'mart_renewable_ratio'), ('marts', 'mart_plant_ranking'),
        ('marts', 'mart_seasonal_pattern')
)
SELECT run_no, layer, asset, count(stored.asset) AS row_count,
    if(asset IN ('generation_raw', 'dim_plant'), NULL, coalesce(sum(kwh), 0)) AS total_kwh
FROM (SELECT unnest([1, 2]) AS run_no, * FROM assets) LEFT JOIN stored USING (run_no, asset)
GROUP BY run_no, layer, asset

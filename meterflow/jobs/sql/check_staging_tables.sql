WITH readings AS (
    SELECT 'staged_readings' AS asset, 1 AS one, * FROM staged_readings
    UNION ALL BY NAME SELECT 'reading_corrections' AS asset, 1 AS one, * FROM reading_corrections
),
results AS (
    SELECT asset, unnest([
        ('not_null', 'trading_date', count(one) - count(trading_date)),
        ('not_null', 'trading_period', count(one) - count(trading_period)),
        ('not_null', 'gen_code', count(one) - count(gen_code)),
        ('not_null', 'fuel_type', count(one) - count(fuel_type)),
        ('not_null', 'generation_kwh', count(one) - count(generation_kwh)),
        ('not_null', 'trading_month', count(one) - count(trading_month)),
        ('min', 'trading_period', count(one) FILTER (trading_period < 1)),
        ('max', 'trading_period', count(one) FILTER (trading_period > 50)),
        ('non_negative', 'generation_kwh',
            count(one) FILTER (generation_kwh < 0 OR isnan(generation_kwh))),
        ('accepted_values', 'fuel_type', count(one) FILTER (
            fuel_type <> 'Unknown' AND fuel_type NOT IN (SELECT fuel FROM fuel_map))),
        ('row_count_sanity', NULL, (count(one) < 1000)::BIGINT),
        ('all_trading_periods_present', NULL, (count(DISTINCT trading_period) < 48)::BIGINT),
        ('fuel_type_standardization', NULL,
            (count(one) FILTER (fuel_type = 'Unknown') > 0.01 * count(one))::BIGINT)
    ]) AS result
    FROM (VALUES ('staged_readings'), ('reading_corrections')) assets(asset)
    LEFT JOIN readings USING (asset)
    GROUP BY asset
)
SELECT asset, result[1] AS check_name, result[2] AS column_name, result[3] AS failures,
    failures = 0 AS passed
FROM results

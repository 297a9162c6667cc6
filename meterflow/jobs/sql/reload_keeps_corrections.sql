SELECT trading_date, trading_period, gen_code, site_code, fuel_type, tech_code, generation_kwh,
    CASE f.origin WHEN 'staged' THEN 'stored' WHEN 'raw' THEN 'reloaded' ELSE 'correction' END
        AS origin
FROM all_facts AS f
WHERE if(
    trading_date BETWEEN '2024-02-01' AND '2024-03-31',
    f.origin IN ('raw', 'late') AND trading_date IN (SELECT trading_date FROM raw_staged),
    f.origin IN ('staged', 'late')
)
QUALIFY row_number() OVER (
    PARTITION BY trading_date, trading_period, gen_code
    ORDER BY generation_kwh DESC, f.origin = 'late'
) = 1

WITH rivals AS (FROM all_facts WHERE origin IN ('staged', 'late')),
totals AS (
    SELECT strftime(trading_date, '%Y%m') AS trading_month, site_code, fuel_type,
        sum(generation_kwh) AS total_kwh
    FROM (
        FROM rivals QUALIFY row_number() OVER (
            PARTITION BY trading_date, trading_period, gen_code
            ORDER BY generation_kwh DESC, fuel_type, site_code NULLS LAST
        ) = 1
    ) GROUP BY ALL
),
units AS (
    FROM (FROM staged_readings UNION ALL BY NAME FROM checked_corrections WHERE failed = [])
    WHERE gen_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gen_code
        ORDER BY trading_date DESC, trading_period DESC, fuel_type, site_code NULLS LAST
    ) = 1
)
SELECT *,
    (rank() OVER (PARTITION BY trading_month ORDER BY round(total_kwh, 3) DESC))::INT
        AS monthly_rank,
    (
        SELECT count(*) FROM units AS u
        WHERE u.site_code IS NOT DISTINCT FROM totals.site_code AND u.fuel_type = totals.fuel_type
    ) AS current_units
FROM totals

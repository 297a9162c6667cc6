WITH changes AS (
    SELECT * FROM day_states
    WHERE origin = 'staged'
    QUALIFY [site_code, fuel_type, tech_code] IS DISTINCT FROM
        lag([site_code, fuel_type, tech_code]) OVER (PARTITION BY gen_code ORDER BY trading_date)
)
SELECT gen_code, (row_number() OVER unit)::INT AS version_no, site_code, fuel_type, tech_code,
    trading_date AS valid_from, lead(trading_date) OVER unit AS valid_to
FROM changes
WINDOW unit AS (PARTITION BY gen_code ORDER BY trading_date)

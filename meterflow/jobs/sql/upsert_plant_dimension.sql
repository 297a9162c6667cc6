SELECT n.gen_code, n.site_code, n.fuel_type, n.tech_code, n.trading_date AS latest_date,
    CASE
        WHEN o.gen_code IS NULL THEN 'inserted'
        WHEN n.site_code IS DISTINCT FROM o.site_code OR n.fuel_type <> o.fuel_type
            OR n.tech_code IS DISTINCT FROM o.tech_code THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM last_states n LEFT JOIN plants o ON o.gen_code = n.gen_code
QUALIFY row_number() OVER (
    PARTITION BY n.gen_code ORDER BY n.trading_date DESC, n.origin = 'raw' DESC
) = 1

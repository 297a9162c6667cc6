SELECT f.trading_date, f.trading_period, f.gen_code, f.generation_kwh, f.fuel_type,
    p.site_code AS current_site_code, p.fuel_type AS current_fuel_type,
    p.tech_code AS current_tech_code, coalesce(f.fuel_type <> p.fuel_type, false) AS fuel_changed
FROM facts f LEFT JOIN plants p ON p.gen_code = f.gen_code

SELECT gen_code, site_code, fuel_type, tech_code, first_date, trading_date AS latest_date
FROM raw_plants

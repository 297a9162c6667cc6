SELECT gen_code, site_code, fuel_type, tech_code FROM plants

SELECT generation_id, trading_date, trading_period, site_code, gen_code, fuel_type, tech_code,
    generation_kwh, strftime(trading_date, '%Y%m') AS trading_month
FROM late_facts

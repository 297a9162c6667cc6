SELECT generation_id, trading_date, trading_period, site_code, gen_code, fuel_type, tech_code,
    generation_kwh, trading_month
FROM facts
WHERE trading_date BETWEEN '2018-01-01' AND '2026-02-28'

SELECT coalesce(y::VARCHAR, 'All') AS trading_year, coalesce(s, 'All') AS season,
    coalesce(f, 'All') AS fuel_type, sum(kwh) AS total_kwh, count(DISTINCT unit) AS generators,
    count(DISTINCT site) AS sites, count(DISTINCT d) AS days
FROM (
    SELECT trading_year, season, fuel_type, generation_kwh, gen_code, site_code, trading_date
    FROM facts
) named(y, s, f, kwh, unit, site, d)
GROUP BY CUBE (y, s, f)
HAVING count(*) > 0

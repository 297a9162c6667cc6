SELECT *, failures = 0 AS passed
FROM (VALUES
    ('fct_generation', 'not_null', 'generation_id',
        (SELECT count(*) FROM facts WHERE generation_id IS NULL)),
    ('fct_generation', 'unique', 'generation_id', (SELECT count(*) FROM (
        SELECT 1 FROM facts GROUP BY generation_id HAVING count(generation_id) > 1))),
    ('fct_generation', 'non_negative', 'generation_kwh',
        (SELECT count(*) FROM facts WHERE generation_kwh < 0 OR isnan(generation_kwh))),
    ('dim_plant', 'not_null', 'gen_code', (SELECT count(*) FROM plants WHERE gen_code IS NULL)),
    ('dim_plant', 'unique', 'gen_code', (SELECT count(*) FROM (
        SELECT 1 FROM plants GROUP BY gen_code HAVING count(gen_code) > 1))),
    ('dim_plant', 'not_null', 'site_code', (SELECT count(*) FROM plants WHERE site_code IS NULL)),
    ('dim_plant', 'not_null', 'fuel_type', (SELECT count(*) FROM plants WHERE fuel_type IS NULL))
) results(asset, check_name, column_name, failures)

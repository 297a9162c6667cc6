WITH RECURSIVE years AS (
    SELECT site_code, fuel_type, trading_year, count(DISTINCT trading_date)::INT AS days,
        sum(generation_kwh) / count(DISTINCT trading_date) AS daily_kwh
    FROM facts WHERE site_code IS NOT NULL GROUP BY ALL
),
streaks AS (
    SELECT *, 0 AS streak FROM years
    UNION ALL
    SELECT y.*, s.streak + 1
    FROM streaks s JOIN years y ON y.site_code = s.site_code AND y.fuel_type = s.fuel_type
        AND y.trading_year = s.trading_year + 1 AND s.daily_kwh - y.daily_kwh > 0.001
)
SELECT site_code, fuel_type, trading_year, days, max(daily_kwh) AS daily_kwh,
    max(streak) AS falling_years
FROM streaks
GROUP BY ALL

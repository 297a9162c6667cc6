WITH periods AS (
    SELECT trading_date, trading_period, next_date, next_period,
        sum(generation_kwh) FILTER (fuel_type = 'Wind') AS wind,
        sum(if(fuel_type IN ('Gas', 'Coal', 'Diesel'), generation_kwh, 0)) AS fossil,
        sum(generation_kwh) AS total
    FROM timed_facts WHERE origin = 'staged' GROUP BY ALL
),
low AS (FROM periods QUALIFY wind < avg(wind) OVER (PARTITION BY year(trading_date)) / 2),
marked AS (
    SELECT *, (trading_date, trading_period) IS DISTINCT FROM
        lag((next_date, next_period)) OVER (ORDER BY trading_date, trading_period) AS starts
    FROM low
)
SELECT any_value(trading_date) FILTER (starts) AS start_date,
    any_value(trading_period) FILTER (starts) AS start_period, count(*)::INT AS periods,
    sum(wind) AS wind_kwh, sum(fossil) AS fossil_kwh, sum(total) AS total_kwh
FROM (SELECT *, sum(starts::INT) OVER (ORDER BY trading_date, trading_period) AS lull FROM marked)
GROUP BY lull
HAVING count(*) >= 12

WITH periods AS (
    SELECT gen_code, trading_date, p, coalesce(bool_or(isfinite(kwh) AND kwh >= 0), false) AS found
    FROM (SELECT *, unnest(range(1, 51)) AS p, unnest(cells) AS kwh FROM raw_rows)
    WHERE gen_code IS NOT NULL AND trading_date IS NOT NULL
    GROUP BY ALL
),
measured AS (
    SELECT *, CASE
        WHEN strftime(trading_date, '%a %m-%d') BETWEEN 'Sun 04-01' AND 'Sun 04-07' THEN 50
        WHEN strftime(trading_date, '%a %m-%d') BETWEEN 'Sun 09-24' AND 'Sun 09-30' THEN 46
        ELSE 48 END AS expected_periods
    FROM periods
)
SELECT gen_code, trading_date, expected_periods,
    (count(*) FILTER (NOT found AND p <= expected_periods))::INT AS missing_periods,
    (min(p) FILTER (NOT found AND p <= expected_periods))::INT AS first_missing,
    (count(*) FILTER (found AND p > expected_periods))::INT AS surplus_periods
FROM measured
GROUP BY ALL
HAVING missing_periods + surplus_periods > 0

SELECT (row_number() OVER (ORDER BY round(sum(generation_kwh), 3) DESC, site_code))::INT AS place,
    site_code, sum(generation_kwh) / 1e6 AS total_gwh,
    100 * sum(generation_kwh) / (SELECT nullif(sum(generation_kwh), 0) FROM facts) AS share_pct
FROM facts
WHERE site_code IS NOT NULL
GROUP BY site_code
QUALIFY place <= 10

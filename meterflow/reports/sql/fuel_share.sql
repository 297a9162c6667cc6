SELECT fuel_type, sum(generation_kwh) / 1e6 AS total_gwh,
    100 * sum(generation_kwh) / (SELECT nullif(sum(generation_kwh), 0) FROM facts) AS share_pct
FROM facts
GROUP BY fuel_type

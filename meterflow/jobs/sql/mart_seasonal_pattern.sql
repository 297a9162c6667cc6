SELECT season, fuel_type, sum(generation_kwh) AS total_kwh,
    round(total_kwh / 1e6, 4) AS total_gwh, count(DISTINCT trading_date) AS days
FROM facts
GROUP BY season, fuel_type

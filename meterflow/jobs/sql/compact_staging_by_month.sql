SELECT trading_month, fuel_type, count(*) AS row_count, count(DISTINCT trading_date)::INT AS days,
    min(trading_date) AS first_date, max(trading_date) AS last_date,
    sum(generation_kwh) AS total_kwh
FROM staged_readings
GROUP BY ALL

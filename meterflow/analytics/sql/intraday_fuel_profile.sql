SELECT season, if(isodow(trading_date) > 5, 'weekend', 'weekday') AS day_type, fuel_type,
    trading_period, count(DISTINCT trading_date)::INT AS days,
    sum(generation_kwh) / count(DISTINCT trading_date) / 500 AS mean_mw
FROM timed_facts
WHERE origin = 'staged' AND day_length = 48
GROUP BY ALL

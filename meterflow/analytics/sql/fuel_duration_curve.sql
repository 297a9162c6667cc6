WITH curves AS (
    SELECT trading_year, fuel_type, list(mw ORDER BY mw DESC) AS outputs,
        unnest(range(0, 101, 5))::INT AS time_pct
    FROM (
        SELECT trading_year, fuel_type, sum(generation_kwh) / 500 AS mw
        FROM facts GROUP BY trading_year, fuel_type, trading_date, trading_period
    )
    GROUP BY trading_year, fuel_type
)
SELECT trading_year, fuel_type, time_pct, len(outputs) AS periods,
    outputs[greatest(1, ceil(time_pct * len(outputs) / 100))::BIGINT] AS output_mw
FROM curves

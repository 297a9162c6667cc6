WITH batch AS (
    SELECT *, if(fuel_type IN (FROM renewables), generation_kwh, 0) AS renewable_kwh
    FROM csv_staged
    WHERE landed_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' AND trading_month = '202403'
    QUALIFY row_number() OVER (
        PARTITION BY trading_date, trading_period, gen_code ORDER BY generation_kwh DESC, fuel_type
    ) = 1
),
months AS (
    SELECT trading_month, sum(generation_kwh) AS total_kwh, sum(renewable_kwh) AS renewable_kwh
    FROM (FROM facts ANTI JOIN batch USING (trading_date) UNION ALL BY NAME FROM batch)
    GROUP BY ALL
)
SELECT *, round(100 * renewable_kwh / nullif(total_kwh, 0), 2) AS renewable_pct FROM months

SELECT trading_date, trading_period,
    to_timestamp(epoch(timezone('Pacific/Auckland', trading_date::TIMESTAMP))
        + 1800 * (trading_period - 1)) AS period_start,
    sum(generation_kwh) / 500 AS total_mw,
    100 * sum(renewable_kwh) / nullif(sum(generation_kwh), 0) AS renewable_pct
FROM timed_facts
WHERE origin = 'staged'
GROUP BY trading_date, trading_period

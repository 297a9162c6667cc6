WITH cell_counts AS (
    SELECT trading_month, count(*) AS raw_rows, sum(50 - list_count(cells))::BIGINT AS null_cells,
        sum(len([c FOR c IN cells IF c < 0 OR NOT isfinite(c)]))::BIGINT AS invalid_cells,
        sum(len(valid))::BIGINT AS valid_cells, coalesce(sum(list_sum(valid)), 0) AS valid_kwh
    FROM raw_rows GROUP BY ALL
)
SELECT c.*, count(f.generation_kwh) AS fact_rows, coalesce(sum(f.generation_kwh), 0) AS fact_kwh
FROM cell_counts c LEFT JOIN raw_facts f ON f.trading_month = c.trading_month
GROUP BY ALL

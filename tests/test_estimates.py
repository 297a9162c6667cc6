"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from math import isfinite, isnan

import pyarrow.parquet as pq
import pytest

from meterflow.audits import queries
from meterflow.schema import PERIOD_COLUMNS, WIDE_COLUMNS
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["delivery", "odd_delivery", "empty_delivery"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact_sql = (
        "SELECT trading_month, fuel_type, list(generation_kwh) FROM staged_readings"
    )
    groups = {
        tuple(key): sorted(kwh)
        for *key, kwh in fetch_sql_rows(tables, f"{exact_sql} GROUP BY ALL")
    }
    actual = collect_sorted_rows(queries.approx_reading_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(groups)
    for month, fuel, count, max_kwh, *estimates in actual:
        readings = groups[month, fuel]
        assert (count, max_kwh) == (len(readings), readings[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_left(readings, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(readings, estimate) >= (quantile - 0.005) * count - 1


def test_sketch_rollup_does_not_double_count_units(spark, tables):
    exact_sql = """
        SELECT fuel_type, span, count(*), count(DISTINCT gen_code),
            count(DISTINCT (trading_date, trading_period, gen_code))
        FROM staged_readings, unnest([trading_month, trading_month[:4], 'All']) AS spans(span)
        WHERE gen_code IS NOT NULL
        GROUP BY ALL
    """
    expected = sorted(fetch_sql_rows(tables, exact_sql))
    assert collect_sorted_rows(queries.approx_distinct_rollup(spark, tables)) == [
        (*row, approx_count(num_units), approx_count(num_keys))
        for *row, num_units, num_keys in expected
    ]


def test_column_profile_is_exact_except_for_distinct_counts(spark, tables):
    raw_table = pq.read_table(f"{tables}/generation_raw.parquet")

    def profile_column(name: str) -> tuple:
        values = raw_table[name].drop_null().to_pylist()
        if name in PERIOD_COLUMNS:
            finite = list(filter(isfinite, values))
            num_invalid = len(values) - sum(value >= 0 for value in finite)
            stats = (
                num_invalid,
                min(finite, default=None),
                max(finite, default=None),
                None,
            )
            values = ["NaN" if isnan(value) else value for value in values]
        else:
            stats = None, None, None, max(map(len, values), default=None)
        return name, raw_table[name].null_count, *stats, approx_count(len(set(values)))

    expected = list(map(profile_column, sorted(WIDE_COLUMNS)))
    assert collect_sorted_rows(queries.profile_raw_columns(spark, tables)) == expected

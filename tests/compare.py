"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.crosscheck import with_shared_definitions
from meterflow.sources.inputs import INPUT_SCHEMAS

# A sum on a rounding boundary can round either way, depending on summation order.
ROUNDED_DECIMALS = {"total_gwh": 4, "renewable_pct": 2}


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query with the shared SQL definitions in scope and return its rows."""
    return _to_tuples(run_sql(data_dir, with_shared_definitions(query)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    columns: Sequence[str] = (),
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            cells = zip(
                actual_row,
                expected_row,
                columns or [""] * len(expected_row),
                strict=True,
            )
            assert all(
                _values_match(*cell) for cell in cells
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that a DataFrame matches the columns, types and rows of a non-empty DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert expected.num_rows, "these tables give the statement nothing to return"
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), expected.column_names)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (2,)
        return (1,) if value != value else (0, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(actual: object, expected: object, column: str) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, int | float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    digits = ROUNDED_DECIMALS.get(column)
    both_rounded = (
        digits
        and actual == round(actual, digits)
        and expected == round(expected, digits)
    )
    tolerance = 1.001 * 10**-digits if both_rounded else 1e-9
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)

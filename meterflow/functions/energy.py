"""Validation, unit conversion and aggregation expressions for energy readings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KWH_PER_GWH = 1e6
KWH_PER_MW_HALF_HOUR = 500.0


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_valid_reading(kwh: Column) -> Column:
    """Return whether a reading is finite and non-negative. `kwh >= 0` alone would accept NaN."""
    return (kwh >= 0) & is_finite(kwh)


def kwh_to_gwh(kwh: Column) -> Column:
    """Convert kWh to GWh."""
    return kwh / KWH_PER_GWH


def kwh_to_mw(kwh: Column) -> Column:
    """Convert kWh generated in a half hour to average power in MW."""
    return kwh / KWH_PER_MW_HALF_HOUR


def round_for_comparison(total_kwh: Column | str) -> Column:
    """Round a total to whole watt-hours so floating-point summation order cannot break ties."""
    return F.round(total_kwh, 3)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0.0))


def sum_of_fuels(fuels: Sequence[str], value_col: str) -> Column:
    """Sum `value_col` over the rows whose fuel_type is in `fuels`."""
    return sum_where(F.col("fuel_type").isin(*fuels), value_col)

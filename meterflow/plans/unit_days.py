"""Unit days: the maximum reading per period, as one day vector per date and non-null unit.

A unit has one unit day per date regardless of its input row count. Per-unit time series processing
is therefore bounded by the number of dates, even when the input is heavily skewed to one unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import periods_in_day
from meterflow.functions.fuel import KNOWN_FUELS
from meterflow.operators.reshape import merge_vectors, pack_periods
from meterflow.plans.staging import parse_dated_days
from meterflow.schema import UNIT_DAY


def build_staged_unit_days(staged_df: DataFrame, *extra: Column) -> DataFrame:
    """Build unit days from staged readings or facts, with `extra` aggregates over their rows."""
    return pack_periods(
        staged_df.filter(F.col("gen_code").isNotNull()), UNIT_DAY, *extra
    )


def build_raw_unit_days(raw_df: DataFrame) -> DataFrame:
    """Build unit days from raw rows with a valid date, including days with no valid readings."""
    return merge_vectors(
        parse_dated_days(raw_df).filter(F.col("gen_code").isNotNull()), UNIT_DAY
    )


def truncate_to_day_length(days_df: DataFrame) -> DataFrame:
    """Truncate each day vector to the number of periods in its date (46, 48 or 50)."""
    return days_df.withColumn("readings", F.slice("readings", 1, periods_in_day()))


def known_fuel() -> Column:
    """Aggregate to the alphabetically first fuel type other than Unknown, or null if there is none.

    Comparing array positions instead of strings keeps the aggregation hash-based.
    """
    sorted_fuels = F.lit(sorted(KNOWN_FUELS))
    position = F.nullifzero(F.array_position(sorted_fuels, F.col("fuel_type")))
    return F.get(sorted_fuels, F.min(position).cast("int") - 1).alias("known_fuel")

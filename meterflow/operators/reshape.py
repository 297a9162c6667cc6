"""Reshape between one row per reading and one row per day.

A day vector holds a day's readings in the array column `readings`, one slot per period. Codes and
dates are then stored once per day instead of once per half hour, so jobs pack readings before a
shuffle and unpack them after it.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schema import MAX_PERIODS, PERIOD_COLUMNS


def _build_day_vector(slot_template: str) -> Column:
    """Build a day vector by formatting the SQL `slot_template` with each {period}."""
    slots_sql = ", ".join(
        slot_template.format(period=period) for period in range(1, MAX_PERIODS + 1)
    )
    return F.expr(f"array({slots_sql})").alias("readings")


def pack_periods(
    readings_df: DataFrame, keys: Sequence[str], *extra: Column
) -> DataFrame:
    """Aggregate rows with trading_period and generation_kwh into one day vector per `keys`.

    Each slot holds the maximum reading for its period, and `extra` aggregates are computed in the
    same pass. Partial aggregation runs before the shuffle, so each task emits one row per key
    regardless of the number of duplicates.
    """
    slot_template = "max(generation_kwh) FILTER (WHERE slot_no = {period})"
    # Replace nulls once per row to avoid a null check in each of the fifty filters.
    indexed_df = readings_df.withColumn("slot_no", F.zeroifnull("trading_period"))
    return indexed_df.groupBy(*keys).agg(_build_day_vector(slot_template), *extra)


def merge_vectors(
    days_df: DataFrame,
    keys: Sequence[str],
    *extra: Column,
    combine: Literal["max", "sum"] = "max",
) -> DataFrame:
    """Merge day vectors element-wise into one per `keys`, also computing `extra` aggregates."""
    return days_df.groupBy(*keys).agg(
        _build_day_vector(combine + "(get(readings, {period} - 1))"), *extra
    )


def unpack_periods(days_df: DataFrame) -> DataFrame:
    """Explode vectors into one row per non-null slot, with trading_period and generation_kwh."""
    exploded_df = days_df.select(
        "*", F.posexplode_outer("readings").alias("slot", "generation_kwh")
    )
    return (
        exploded_df.filter(F.col("generation_kwh").isNotNull())
        .withColumn("trading_period", F.col("slot") + 1)
        .drop("readings", "slot")
    )


def pivot_periods(days_df: DataFrame) -> DataFrame:
    """Expand day vectors into the publisher's wide format, with one column per period."""
    period_exprs = [
        f"get(readings, {slot}) AS {name}" for slot, name in enumerate(PERIOD_COLUMNS)
    ]
    return days_df.selectExpr("*", *period_exprs).drop("readings")

"""Deduplicate rows by key. Null keys are grouped like any other value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.vectors import period_mask
from meterflow.operators.reshape import pack_periods


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_col: Column, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the maximum `order_col` per `keys`, breaking ties by smallest `tie_break`.

    Nulls sort last in both. Spark applies the top-1 limit before the shuffle as well as after it,
    so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(
        order_col.desc(), *map(F.asc_nulls_last, tie_break)
    )
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def max_row_values(order_col: Column, tie_break: Sequence[str]) -> Column:
    """Aggregate to a struct of the `tie_break` columns of the row `deduplicate_by_max` would keep.

    Unlike a window function, this can be combined with other aggregates and works on streams.
    """
    nulls_last_keys = [
        sort_key for name in tie_break for sort_key in (F.isnull(name), F.col(name))
    ]
    return F.min_by(F.struct(*tie_break), F.struct(-order_col, *nulls_last_keys))


def pack_candidates(
    df: DataFrame, day_keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Pack readings into the day vectors that `deduplicate_day_vectors` expects."""
    return pack_periods(df, [*day_keys, *tie_break], period_mask().alias("filled"))


def deduplicate_day_vectors(
    days_df: DataFrame, day_keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Deduplicate day vectors per `day_keys` and period, using the `deduplicate_by_max` ordering.

    `days_df` has one vector per combination of `day_keys` and `tie_break` values, so any number of
    duplicates of a key were already merged before the shuffle. Its `filled` column is each vector's
    `slot_mask`. Only days on which two vectors have a reading for the same period are exploded and
    deduplicated period by period.
    """
    day_window = Window.partitionBy(*day_keys)
    reading_count = F.sum(F.bit_count("filled")).over(day_window)
    period_count = F.bit_count(F.bit_or("filled").over(day_window))
    has_conflict = F.col("contested")
    day_vector = F.col("readings")
    kwh = F.col("kwh")
    candidates_df = (
        days_df.withColumn("contested", reading_count > period_count)
        .select(
            "*",
            F.posexplode_outer(F.when(has_conflict, day_vector)).alias("slot", "kwh"),
        )
        .filter(F.when(has_conflict, kwh.isNotNull()).otherwise(F.col("filled") != 0))
        .withColumns(
            {
                "readings": F.when(~has_conflict, day_vector),
                "claim": F.coalesce("slot", "filled"),
            }
        )
    )
    # A day's unexploded vectors all have distinct masks, so deduplication keeps every one of them.
    deduplicated_df = deduplicate_by_max(
        candidates_df, [*day_keys, "claim"], kwh, tie_break
    )
    single_reading_vector = F.array_insert(
        F.array().cast("array<double>"), F.col("slot") + 1, kwh
    )
    return deduplicated_df.select(
        *day_keys,
        *tie_break,
        F.coalesce(day_vector, single_reading_vector).alias("readings")
    )


def select_max_readings(
    readings_df: DataFrame, day_keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Select the maximum reading per `day_keys` and period, with its row's `tie_break` columns.

    Once unpacked, the result equals `deduplicate_by_max` on the readings, but only day vectors are
    shuffled.
    """
    return deduplicate_day_vectors(
        pack_candidates(readings_df, day_keys, tie_break), day_keys, tie_break
    )

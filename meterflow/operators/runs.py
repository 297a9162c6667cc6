"""Find runs of consecutive half-hour periods (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import period_index


def merge_consecutive_spans(
    spans_df: DataFrame, series_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge consecutive spans into one row per run and `series_keys`.

    A span covers `periods` half hours of its trading_date, starting at trading_period. Spans in a
    series must not overlap, which limits a series to about 17,500 rows a year. Runs continue across
    midnight and daylight saving transitions. Each output row has the run's start and end date and
    period, its length and the given `aggregates`.
    """
    length = F.col("periods")
    series_window = Window.partitionBy(*series_keys).orderBy("position")
    return (
        spans_df.withColumn("position", period_index())
        .withColumn(
            "run", F.col("position") + length - F.sum(length).over(series_window)
        )
        .groupBy(*series_keys, "run")
        .agg(
            F.min("trading_date").alias("start_date"),
            F.min_by("trading_period", "position").alias("start_period"),
            F.max("trading_date").alias("end_date"),
            F.max_by(F.col("trading_period") + length - 1, "position").alias(
                "end_period"
            ),
            F.sum(length).cast("int").alias("periods"),
            *aggregates,
        )
        .drop("run")
    )

"""Stateful streaming aggregation with one state store row per arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.calendar import utc_date
from meterflow.functions.fuel import UNKNOWN
from meterflow.quality.checks import all_pass, row_passes
from meterflow.quality.suites import FUEL_MAPPING_CHECK, READING_CHECKS
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.control import overwrite_writer, start


def arrival_quality(corrections: DataFrame) -> DataFrame:
    """Compute row and failure counts, maximum delay and an alert flag per UTC arrival date."""
    failure_count = F.count_if(~row_passes(READING_CHECKS))
    return (
        corrections.withColumn("received_date", utc_date("received_at"))
        .groupBy("received_date")
        .agg(
            F.count("*").alias("row_count"),
            failure_count.alias("failing_rows"),
            F.count_if(F.col("fuel_type") == UNKNOWN).alias("unknown_rows"),
            F.max(F.datediff("received_date", "trading_date")).alias("max_delay_days"),
            ((failure_count > 0) | ~all_pass([FUEL_MAPPING_CHECK])).alias("alert"),
        )
    )


def start_quality_monitor(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the `arrival_quality` report from a stream of unvalidated readings."""
    writer = overwrite_writer(arrival_quality(corrections), warehouse.arrival_quality)
    return start(writer, warehouse, "quality_monitor", every)

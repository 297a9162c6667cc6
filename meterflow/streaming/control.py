"""Helpers for running streaming queries that can be stopped and restarted at any point."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow.sources.table import Table
from meterflow.sources.warehouse import Warehouse

_POLL_SECONDS = 5


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query from the warehouse checkpoint for `name`.

    If `every` is a trigger interval, such as "5 minutes", the query keeps running. Otherwise it
    processes all available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=warehouse.progress_path(name)
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    df: DataFrame, load_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and a retry-stable load ID to `load_batch`."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: load_batch(batch_df, f"batch-{batch_id}")
    )


def overwrite_writer(agg_df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that overwrites `table` with a streaming aggregate after each micro-batch.

    The aggregate is held in Spark's checkpointed state with no watermark, so late rows are never
    dropped and a failed write loses no data.
    """
    return foreach_batch_writer(
        agg_df, lambda batch_df, _: table.overwrite(batch_df)
    ).outputMode("complete")


def append_writer(df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a file sink writer that appends to `table`, exactly once via its metadata log."""
    writer = df.selectExpr(*table.schema.names).writeStream.format("parquet")
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    return writer.option("path", table.data_path)

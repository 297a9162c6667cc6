"""Append-only streaming jobs: landed files to raw rows, and raw rows to staged readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterflow.jobs.ingest import load_lines, list_new_files
from meterflow.plans.staging import parse_dated_days, staged_rows, undated_rows
from meterflow.sources.landing import LandingFolder
from meterflow.sources.table import writing_partitions
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.control import append_writer, foreach_batch_writer, start


def start_ingest(
    warehouse: Warehouse, landing: LandingFolder, every: str | None = None
) -> StreamingQuery:
    """Ingest each newly landed file into the raw table once and quarantine its bad lines.

    Files already ingested by a batch run are skipped, so batch and streaming runs can alternate.
    """

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_lines(
            warehouse, landing.lines_in(batch_df, list_new_files(warehouse, landing))
        )

    return start(
        foreach_batch_writer(landing.stream_text(), load_batch),
        warehouse,
        "ingest",
        every,
    )


def start_staging(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each valid reading from a stream of raw rows to `stream_staging`, exactly once."""
    # Rebalance by date before unpivoting to reduce shuffle size and output file count.
    readings = staged_rows(parse_dated_days(raw).hint("rebalance", "trading_date"))
    # A streaming query retains the session config it was started with.
    with writing_partitions(warehouse.spark, expanding=True):
        return start(
            append_writer(readings, warehouse.stream_staging),
            warehouse,
            "staging",
            every,
        )


def start_undated_quarantine(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine the rows that `start_staging` drops because they have no valid date."""
    writer = append_writer(undated_rows(raw), warehouse.stream_undated_rows)
    return start(writer, warehouse, "undated_rows", every)

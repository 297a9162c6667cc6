"""Ingest landed files into the raw table. Lines that cannot be staged are quarantined, not dropped."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.vectors import slot_count, slot_sum
from meterflow.plans.staging import parse_raw_days
from meterflow.sources.landing import LandingFolder
from meterflow.sources.warehouse import Warehouse
from meterflow.sources.wide_csv import (
    bad_lines,
    has_bad_number,
    parse_lines,
    to_raw_rows,
)


class BadNumberError(ValueError):
    """Raised when a strict load encounters a non-numeric period field."""


@contextmanager
def _persist_parsed_lines(
    lines: DataFrame, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield the parsed lines, persisted to executor disk for reuse across multiple writes.

    With `strict`, any malformed number fails the load before anything is written.
    """
    parsed = parse_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        if strict and (bad_row := parsed.filter(has_bad_number()).first()):
            raise BadNumberError(
                f"{bad_row.file_name}: period {bad_row.first_bad_period} of {bad_row.line_text!r}"
            )
        yield parsed
    finally:
        parsed.unpersist()


def rebuild_raw(
    warehouse: Warehouse, landing: LandingFolder, strict: bool = False
) -> None:
    """Create or replace the raw table and its quarantine table from all landed files."""
    file_names = landing.file_names()
    with _persist_parsed_lines(landing.read_lines(file_names), strict) as parsed:
        warehouse.bad_lines.overwrite(bad_lines(parsed))
        warehouse.raw.overwrite(to_raw_rows(parsed))
    warehouse.ingested_files.overwrite(landing.arrival_times(file_names))


def reload_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    file_names: Sequence[str],
    strict: bool = False,
) -> None:
    """Replace the raw rows and bad lines for the given files only.

    This lets a republished file supersede the old version, even with lower readings or none.
    """
    if not file_names:
        return
    with _persist_parsed_lines(landing.read_lines(file_names), strict) as parsed:
        warehouse.bad_lines.reload_partitions(file_names, bad_lines(parsed))
        warehouse.raw.reload_partitions(file_names, to_raw_rows(parsed))
    # Mark the files as ingested last, so that a failed load is retried.
    warehouse.ingested_files.replace_partitions(landing.arrival_times(file_names))


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load the lines of complete new files and mark those files as ingested."""
    with _persist_parsed_lines(lines) as parsed:
        warehouse.bad_lines.replace_partitions(bad_lines(parsed))
        warehouse.raw.replace_partitions(to_raw_rows(parsed))
        files = parsed.select("file_name", "landed_at").distinct()
        warehouse.ingested_files.replace_partitions(files)


def list_new_files(warehouse: Warehouse, landing: LandingFolder) -> list[str]:
    """Return the names of landed files that have not been ingested yet."""
    return sorted(
        set(landing.file_names()) - set(warehouse.ingested_files.partitions())
    )


def ingest_new_files(
    warehouse: Warehouse, landing: LandingFolder, strict: bool = False
) -> list[str]:
    """Incrementally ingest newly landed files and return their names.

    Each file is parsed only once, and its rows are retained after it leaves the landing folder.
    """
    new_file_names = list_new_files(warehouse, landing)
    reload_files(warehouse, landing, new_file_names, strict)
    return new_file_names


def file_totals(raw: DataFrame) -> DataFrame:
    """Return the raw row count, valid reading count and total valid kWh for each file."""
    return (
        parse_raw_days(raw)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(slot_count("readings")).alias("readings"),
            F.sum(slot_sum("readings")).alias("total_kwh"),
        )
    )

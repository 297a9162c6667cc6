"""Apply late-arriving corrections to the fact table. Conflicts resolve to the larger reading."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from meterflow.dates import DateWindow
from meterflow.jobs import loads
from meterflow.operators.joins import upsert_by_key
from meterflow.plans.facts import (
    build_fact_days,
    fact_rows,
    find_fact_changes,
    build_raw_fact_days,
)
from meterflow.plans.plants import latest_state
from meterflow.plans.staging import parse_days_in_months, stage_readings, staged_rows
from meterflow.quality.checks import split_valid_invalid
from meterflow.quality.suites import READING_CHECKS
from meterflow.runtime import materialize, run_concurrently
from meterflow.schema import READING_KEY
from meterflow.sources.table import count_rows_by_partition
from meterflow.sources.warehouse import Warehouse


def validate_corrections(
    warehouse: Warehouse, corrections: DataFrame, load_id: str
) -> DataFrame:
    """Validate corrections, quarantine the invalid rows, and store and return the valid ones.

    `load_id` identifies the batch. Reusing it overwrites the previous attempt's output.
    """
    accepted, rejected = split_valid_invalid(corrections, READING_CHECKS)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.corrections.write_partition, load_id, accepted),
        partial(warehouse.rejected_corrections.write_partition, load_id, rejected),
    )
    return warehouse.corrections.read_partition(load_id)


def merge_corrections(
    warehouse: Warehouse, corrections: DataFrame, load_id: str
) -> DataFrame:
    """Validate corrections, upsert them into the fact table by natural key and return the changes.

    The largest valid reading per key is inserted if the key is new, or replaces the existing fact
    if it is strictly larger. Only date partitions with changes are rewritten.
    """
    accepted = validate_corrections(warehouse, corrections, load_id)
    existing = warehouse.facts.read_partitions(
        count_rows_by_partition(accepted, "trading_date")
    )
    changes = _log_changes(
        warehouse, find_fact_changes(existing, build_fact_days(accepted)), load_id
    )
    loads.upsert_readings(warehouse, changes)
    return changes


def update_corrected_marts(warehouse: Warehouse, load_id: str) -> None:
    """Refresh the marts after a correction, reading only the affected months."""
    changes = warehouse.fact_changes.read_partition(load_id)
    loads.load_marts(warehouse, list(count_rows_by_partition(changes, "trading_month")))


def months_with_readings(raw: DataFrame, window: DateWindow | None = None) -> list[str]:
    """Return the yyyyMM months with a valid reading in `raw`, optionally limited to `window`."""
    return list(count_rows_by_partition(stage_readings(raw, window), "trading_month"))


def reprocess_months(
    warehouse: Warehouse, raw: DataFrame, months: Sequence[str], load_id: str
) -> DataFrame:
    """Reload staging and facts for `months`, and return the inserted or increased facts.

    `raw` must contain all raw rows, both originals and corrections.
    """
    parsed_days = parse_days_in_months(raw, months)
    fact_days, _ = run_concurrently(
        warehouse.spark,
        partial(materialize, build_raw_fact_days(parsed_days)),
        partial(warehouse.staging.replace_partitions, parsed_days, staged_rows),
    )
    existing = warehouse.facts.read_months(months)
    changes = _log_changes(warehouse, find_fact_changes(existing, fact_days), load_id)
    warehouse.facts.replace_partitions(fact_days, fact_rows)
    loads.reapply_corrections(warehouse, months)
    return changes


def apply_correction_file(
    warehouse: Warehouse, file_name: str, load_id: str
) -> DataFrame:
    """Propagate an ingested correction file through to the dimension and marts; return the changes."""
    if file_name not in warehouse.raw.partitions():
        raise FileNotFoundError(f"the raw table holds no rows of {file_name}")
    raw = warehouse.raw.read()
    months = months_with_readings(raw.filter(raw.file_name == file_name))
    changes = reprocess_months(
        warehouse, warehouse.raw.read_months(months), months, load_id
    )
    loads.upsert_plants(warehouse, latest_state(warehouse.staging.read_months(months)))
    loads.load_marts(warehouse, months)
    return changes


def _log_changes(warehouse: Warehouse, changes: DataFrame, load_id: str) -> DataFrame:
    """Write inserted and increased facts to the change log before the fact table is updated.

    A retry cannot detect changes that a previous attempt applied, so its entries are preserved.
    """
    change_log = warehouse.fact_changes
    if load_id in change_log.partitions():
        changes = materialize(
            upsert_by_key(change_log.read_partition(load_id), changes, READING_KEY)
        )
    change_log.write_partition(load_id, changes)
    return change_log.read_partition(load_id)

"""Per-table load steps that make up a pipeline run."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from meterflow.dates import DateWindow, date_prefix, trading_date_in
from meterflow.plans import marts, plants
from meterflow.plans.facts import (
    build_fact_days,
    build_fact_days_by_date,
    fact_rows,
    find_fact_changes,
    build_raw_fact_days,
)
from meterflow.plans.staging import parse_dated_days, staged_rows, undated_rows
from meterflow.quality.checks import ALL_CHECKS, CheckPolicy
from meterflow.quality.suites import check_report
from meterflow.runtime import create_local_df, materialize, run_concurrently
from meterflow.schema import FACT_CHANGES, READING_KEY, UNIT_ATTRIBUTES
from meterflow.sources.table import ExpandFn, Table, count_rows_by_partition
from meterflow.sources.warehouse import Warehouse


def load_staging(
    warehouse: Warehouse,
    raw: DataFrame,
    window: DateWindow | None = None,
    clear: bool = False,
) -> None:
    """Stage the raw rows in `window`, overwriting the date partitions that receive rows.

    Other partitions in the window are left unchanged unless `clear` is set.
    """
    _load_dates(
        warehouse.staging, parse_dated_days(raw, window), staged_rows, window, clear
    )


def load_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    window: DateWindow | None = None,
    clear: bool = False,
    date_sizes: Collection[int] | None = None,
) -> None:
    """Overwrite the fact partitions for the dates in `staged` that fall within `window`.

    `staged` must contain all rows for those dates. With `clear`, dates in the window that are no
    longer in the source are deleted. Pass `date_sizes` (readings per date) if known to save a scan.
    """
    fact_days = build_fact_days_by_date(
        staged.filter(window.contains()) if window else staged, date_sizes
    )
    _load_dates(
        replace(warehouse.facts, arrive_grouped=True),
        fact_days,
        fact_rows,
        window,
        clear,
    )


def load_raw_facts(
    warehouse: Warehouse,
    raw: DataFrame,
    window: DateWindow | None = None,
    clear: bool = False,
) -> None:
    """Like `load_facts`, but load directly from `raw` to avoid exploding and repacking day vectors."""
    _load_dates(
        warehouse.facts,
        build_raw_fact_days(parse_dated_days(raw, window)),
        fact_rows,
        window,
        clear,
    )


def _load_dates(
    table: Table,
    day_vectors: DataFrame,
    expand_fn: ExpandFn,
    window: DateWindow | None,
    clear: bool,
) -> None:
    if not clear:
        table.replace_partitions(day_vectors, expand_fn)
    elif window:
        table.reload_partitions(map(str, window.dates()), day_vectors, expand_fn)
    else:
        raise ValueError("only a window of dates can be cleared")


def upsert_readings(warehouse: Warehouse, readings: DataFrame) -> list[str]:
    """Upsert valid readings into the fact table, keeping the largest per key; return their dates.

    Only those date partitions are read and rewritten.
    """
    columns = [*READING_KEY, *UNIT_ATTRIBUTES, "generation_kwh"]
    incoming_counts = count_rows_by_partition(readings, "trading_date")
    dates = list(incoming_counts)
    candidates = (
        warehouse.facts.read_partitions(dates)
        .select(columns)
        .union(readings.select(columns))
    )
    row_counts = warehouse.facts.row_counts(dates) + incoming_counts
    load_facts(warehouse, candidates, date_sizes=row_counts.values())
    return dates


def rebuild_facts(
    warehouse: Warehouse, window: DateWindow, clear: bool = False
) -> None:
    """Rebuild the facts in `window` from the staging table and accepted corrections."""
    staging = warehouse.staging
    months = window.months()
    row_counts = staging.row_counts(f"{date_prefix(month)}*" for month in months)
    date_sizes = [row_counts[str(day)] for day in window.dates()]
    load_facts(warehouse, staging.read_window(window), window, clear, date_sizes)
    reapply_corrections(warehouse, months)


def reapply_corrections(warehouse: Warehouse, months: Sequence[str]) -> DataFrame:
    """Reapply accepted corrections to the dates in `months` that have facts; return the changes.

    These corrections are not in staging, so rebuilding facts from it would otherwise undo them.
    """
    accepted = warehouse.corrections.read_months(months)
    if not accepted.inputFiles():
        return create_local_df(warehouse.spark, [], FACT_CHANGES)
    existing = warehouse.facts.read_months(months)
    has_facts = trading_date_in(count_rows_by_partition(existing, "trading_date"))
    changes = materialize(
        find_fact_changes(existing, build_fact_days(accepted.filter(has_facts)))
    )
    upsert_readings(warehouse, changes)
    return changes


def quarantine_undated_rows(warehouse: Warehouse, raw: DataFrame) -> None:
    """Quarantine raw rows without a valid date, since no date window will ever stage them."""
    warehouse.undated_rows.replace_partitions(undated_rows(raw))


def rebuild_plants(warehouse: Warehouse, staged: DataFrame) -> None:
    """Overwrite the plant dimension with each unit's latest state in `staged`."""
    warehouse.plants.overwrite(plants.latest_state(staged))


def upsert_plants(warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Upsert unit `states` into the plant dimension and return it with each row's merge outcome."""
    merged = materialize(plants.merge_states(warehouse.plants.read(), states))
    warehouse.plants.overwrite(merged)
    return merged


def add_plant_sightings(warehouse: Warehouse, states: DataFrame) -> None:
    """Merge incremental `states` into the plant dimension. Arrival order does not matter."""
    warehouse.plants.overwrite(plants.combine_states(warehouse.plants.read(), states))


def rebuild_plant_history(warehouse: Warehouse, staged: DataFrame) -> None:
    """Rebuild the unit attribute history from `staged`."""
    warehouse.plant_history.overwrite(plants.attribute_history(staged))


def load_summary(warehouse: Warehouse, months: Sequence[str] | None = None) -> None:
    """Rebuild the unit-month summary, fully or for `months`. This is the marts' only fact scan."""
    if months is None:
        warehouse.unit_months.overwrite(marts.unit_months(warehouse.facts.read()))
    else:
        summary = marts.unit_months(warehouse.facts.read_months(months))
        warehouse.unit_months.reload_partitions(months, summary)


def mart_plans(warehouse: Warehouse) -> dict[Table, Callable[[DataFrame], DataFrame]]:
    """Map each mart to the transformation that builds it from the unit-month summary."""
    return {
        warehouse.monthly: marts.generation_monthly,
        warehouse.renewable: marts.renewable_ratio,
        warehouse.ranking: marts.plant_ranking,
        warehouse.seasonal: marts.seasonal_pattern,
    }


def load_mart(
    warehouse: Warehouse, mart: Table, months: Sequence[str] | None = None
) -> None:
    """Rebuild a mart from the stored summary, limited to `months` if it is partitioned by month."""
    transform = mart_plans(warehouse)[mart]
    summary = warehouse.unit_months
    if months is None or mart.partition_by != "trading_month":
        mart.overwrite(transform(summary.read()))
    else:
        mart.reload_partitions(months, transform(summary.read_partitions(months)))


def load_marts(warehouse: Warehouse, months: Sequence[str] | None = None) -> None:
    """Rebuild the summary and the four marts.

    An incremental refresh of `months` matches a full rebuild if no other month's facts changed.
    """
    load_summary(warehouse, months)
    steps = (
        partial(load_mart, warehouse, mart, months) for mart in mart_plans(warehouse)
    )
    run_concurrently(warehouse.spark, *steps)


def check_tables(
    warehouse: Warehouse, *tables: Table, policy: CheckPolicy = ALL_CHECKS
) -> None:
    """Run data quality checks on the tables' current contents and save the results."""
    reports = (check_report(table.name, table.read(), policy) for table in tables)
    table_names = [table.name for table in tables]
    warehouse.check_results.reload_partitions(
        table_names, reduce(DataFrame.union, reports)
    )

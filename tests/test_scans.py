"""Use Spark task metrics to check that jobs avoid redundant table scans."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

import pytest

from meterflow.dates import DateWindow
from meterflow.jobs import loads
from meterflow.plans.facts import build_facts
from meterflow.runtime import materialize
from meterflow.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_day_readings, make_reading
from tests.compare import collect_sorted_rows

WINDOW = DateWindow(date(2024, 1, 1), date(2024, 1, 2))
# Includes null and empty codes, and a duplicate of every reading.
STAGED_ROWS = 2 * [
    row
    for day in WINDOW.dates()
    for unit in ("A1", "", None)
    for row in make_day_readings([1.0] * 48, day, unit=unit, site_code=unit)
]
SKEWED_DATE_ROWS = [make_reading(unit=f"U{n}") for n in range(200)]


@pytest.fixture
def scans(spark):
    """Provide a function that runs a step and returns its nonzero input row counts per stage."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def measure_scans(step: Callable, *args: object) -> list[int]:
        job_group = uuid4().hex
        context.setJobGroup(job_group, "", False)
        try:
            step(*args)
        finally:
            context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        counts = (
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )
        return [count for count in counts if count]

    return measure_scans


@pytest.fixture
def rows_read(scans):
    return lambda *args: sum(scans(*args))


def test_rebuild_facts_scans_staging_once(warehouse, frames, rows_read):
    warehouse.staging.overwrite(
        frames.staged(*STAGED_ROWS, make_reading(day="2024-01-03"))
    )
    footer_count = len(list_data_files(warehouse.staging.path))
    assert (
        rows_read(loads.rebuild_facts, warehouse, WINDOW)
        == len(STAGED_ROWS) + footer_count
    )
    assert collect_sorted_rows(warehouse.facts.read()) == collect_sorted_rows(
        build_facts(frames.staged(*STAGED_ROWS))
    )


def test_footer_row_counts_sum_across_files_and_skip_empty_partitions(
    warehouse, frames
):
    staging = warehouse.staging
    assert staging.row_counts(["*"]) == {}
    staging.overwrite(
        frames.staged(
            *STAGED_ROWS, make_reading(day="2024-01-03"), make_reading(day="2024-02-01")
        )
    )
    staging.append(frames.staged(make_reading(None)))
    staging.reload_partitions(["2024-01-03"], frames.staged())
    rows_per_date = len(STAGED_ROWS) // 2
    assert staging.row_counts(["2024-01-*"]) == {
        "2024-01-01": rows_per_date,
        "2024-01-02": rows_per_date + 1,
    }
    assert staging.row_counts([]) == staging.row_counts(["2024-01-03"]) == {}


def test_rebuilding_empty_window_clears_facts(warehouse, frames):
    loads.load_facts(warehouse, frames.staged(*STAGED_ROWS))
    loads.rebuild_facts(warehouse, WINDOW, clear=True)
    assert warehouse.facts.read().isEmpty()


def test_rebuild_facts_splits_skewed_date_across_files(warehouse, frames, monkeypatch):
    monkeypatch.setattr("meterflow.plans.facts.READINGS_PER_FILE", 10)
    warehouse.staging.overwrite(frames.staged(*SKEWED_DATE_ROWS))
    loads.rebuild_facts(warehouse, WINDOW)
    assert len(list_data_files(warehouse.facts.path)) >= 8
    assert warehouse.facts.read().count() == len(SKEWED_DATE_ROWS)


def test_upsert_scans_affected_fact_partitions_once(warehouse, frames, rows_read):
    loads.load_facts(warehouse, frames.staged(*STAGED_ROWS))
    existing_df = warehouse.facts.read_partition("2024-01-02")
    late_rows = 2 * [
        make_reading(2.0, unit=None),
        make_reading(0.5),
        make_reading(day="2024-02-01", site_code=None),
    ]
    rows_per_scan = existing_df.count() + len(existing_df.inputFiles())
    updates_df = materialize(frames.staged(*late_rows))
    assert rows_read(
        loads.upsert_readings, warehouse, updates_df
    ) == rows_per_scan + 2 * len(late_rows)
    assert collect_sorted_rows(warehouse.facts.read()) == collect_sorted_rows(
        build_facts(frames.staged(*STAGED_ROWS, *late_rows))
    )


def test_upsert_returns_affected_dates_and_is_noop_for_empty_input(warehouse, frames):
    assert loads.upsert_readings(warehouse, frames.staged(*STAGED_ROWS)) == [
        "2024-01-01",
        "2024-01-02",
    ]
    files = list_data_files(warehouse.facts.path)
    assert loads.upsert_readings(warehouse, frames.staged()) == []
    assert list_data_files(warehouse.facts.path) == files


def test_upsert_splits_new_or_existing_skewed_date_across_files(
    warehouse, frames, monkeypatch
):
    monkeypatch.setattr("meterflow.plans.facts.READINGS_PER_FILE", 10)
    for rows in SKEWED_DATE_ROWS, SKEWED_DATE_ROWS[:1]:
        loads.upsert_readings(warehouse, frames.staged(*rows))
        assert len(list_data_files(warehouse.facts.path)) >= 8
        assert warehouse.facts.read().count() == len(SKEWED_DATE_ROWS)


@pytest.fixture
def loaded(spark, frames, tmp_path):
    """Return a warehouse with marts loaded, under a path containing a space and a mart name."""
    warehouse = Warehouse(spark, str(tmp_path / "old copy/marts/mart_plant_ranking"))
    loads.load_facts(
        warehouse,
        frames.staged(*STAGED_ROWS, make_reading(day="2023-06-01", fuel="Gas")),
    )
    loads.load_marts(warehouse)
    return warehouse


def build_noop_mart_plans(warehouse: Warehouse) -> list[dict]:
    return [dict.fromkeys(loads.mart_plans(warehouse), lambda: None)]

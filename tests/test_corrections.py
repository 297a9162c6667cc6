from datetime import date

import pytest

from meterflow.dates import DateWindow
from meterflow.jobs import corrections, loads
from tests.builders import list_data_files, make_raw_row, make_reading
from tests.compare import collect_sorted_rows

WINDOW = DateWindow(date(2024, 1, 1), date(2024, 2, 29))
ORIGINAL_ROWS = make_raw_row([5.0, 5.0, 5.0]), make_raw_row([1.0], "2024-02-01")


@pytest.fixture
def loaded(warehouse, frames):
    loads.load_staging(warehouse, frames.raw(*ORIGINAL_ROWS))
    loads.rebuild_facts(warehouse, WINDOW)
    return warehouse


@pytest.fixture
def late(frames):
    kwh_by_period = {1: 4.0, 2: 5.0, 3: 6.0, 4: 0.0, 51: 9.0}
    january_rows = (
        make_reading(kwh, period=period, fuel="Gas")
        for period, kwh in kwh_by_period.items()
    )
    return frames.corrections(*january_rows, make_reading(0.5, "2024-02-01"))


EXPECTED_MERGED_ROWS = [
    (1, 5.0, "Hydro"),
    (2, 5.0, "Hydro"),
    (3, 6.0, "Gas"),
    (4, 0.0, "Gas"),
]


def collect_january_facts(warehouse) -> list[tuple]:
    facts_df = warehouse.facts.read_months(["202401"])
    return collect_sorted_rows(
        facts_df, "trading_period", "generation_kwh", "fuel_type"
    )


def list_february_files(warehouse) -> set:
    return list_data_files(warehouse.root, "*/*/trading_date=2024-02-01/*")


def test_merge_upserts_only_new_or_strictly_larger_readings(loaded, late):
    files_before = list_february_files(loaded)
    changes_df = corrections.merge_corrections(loaded, late, "first")
    assert collect_sorted_rows(changes_df, "trading_period", "old_kwh") == [
        (3, 5.0),
        (4, None),
    ]
    assert collect_january_facts(loaded) == EXPECTED_MERGED_ROWS
    assert list_february_files(loaded) == files_before
    assert collect_sorted_rows(loaded.rejected_corrections.read(), "failed_checks") == [
        ("trading_period:max",)
    ]


def test_merge_is_idempotent_and_preserves_change_log(loaded, late):
    for _ in range(2):
        changes_df = corrections.merge_corrections(loaded, late, "first")
    corrections.update_corrected_marts(loaded, "first")
    assert collect_january_facts(loaded) == EXPECTED_MERGED_ROWS
    assert collect_sorted_rows(changes_df, "trading_period", "old_kwh") == [
        (3, 5.0),
        (4, None),
    ]
    assert loaded.rejected_corrections.read().count() == 1
    assert ("202401", 16.0, 10.0, 62.5) in collect_sorted_rows(loaded.renewable.read())
    assert corrections.merge_corrections(loaded, late, "second").isEmpty()


def test_rebuilding_facts_keeps_merged_corrections(loaded, late):
    corrections.merge_corrections(loaded, late, "first")
    loads.rebuild_facts(loaded, WINDOW)
    assert collect_january_facts(loaded) == EXPECTED_MERGED_ROWS


def test_corrections_do_not_restore_deleted_date(loaded, late, frames):
    corrections.merge_corrections(loaded, late, "first")
    loads.load_staging(loaded, frames.raw(ORIGINAL_ROWS[1]), WINDOW, clear=True)
    loads.rebuild_facts(loaded, WINDOW, clear=True)
    assert collect_january_facts(loaded) == []


def test_correction_file_reprocesses_only_affected_months(loaded, frames):
    files_before = list_february_files(loaded)
    file_name = "202401_rev1_Generation_MD.csv"
    loaded.raw.overwrite(
        frames.raw(*ORIGINAL_ROWS, make_raw_row([4.0, 7.0], file_name=file_name))
    )
    changes_df = corrections.apply_correction_file(loaded, file_name, "rev1")
    assert collect_sorted_rows(
        changes_df, "trading_period", "old_kwh", "generation_kwh"
    ) == [(2, 5.0, 7.0)]
    assert [kwh for _, kwh, _ in collect_january_facts(loaded)] == [5.0, 7.0, 5.0]
    assert loaded.staging.read().count() == 6
    assert collect_sorted_rows(loaded.monthly.read(), "trading_month", "total_kwh") == [
        ("202401", 17.0)
    ]
    assert list_february_files(loaded) == files_before

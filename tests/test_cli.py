from pathlib import Path

import pytest

from meterflow.audits.queries import file_layout_drift
from meterflow.cli import FAILED, main
from meterflow.reports.stored import REPORTS, run_stored_report
from meterflow.sources.warehouse import Warehouse
from tests.builders import (
    JANUARY,
    csv_line,
    list_data_files,
    write_csv_file,
    make_raw_row,
    make_reading,
)
from tests.compare import collect_sorted_rows


def run(warehouse: Warehouse, *args: object) -> int:
    return main(["--warehouse", warehouse.root, *map(str, args)])


@pytest.fixture(scope="module")
def loaded(spark, delivery) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    assert run(warehouse, "land", delivery) == 0
    disable_flags = "--disable", "custom", "--disable", "not_null"
    assert run(warehouse, "backfill", "2024-01-01", "2024-06-30", *disable_flags) == 0
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_loaded_warehouse(loaded, name):
    run_stored_report(loaded, name).write.format("noop").mode("overwrite").save()


def test_overview_report_matches_sql_on_fact_table(spark, loaded, tmp_path):
    statement = "SELECT sum(generation_kwh) / 1e6 AS total_gwh FROM fct_generation"
    assert run(loaded, "sql", statement, "--output", tmp_path / "sql") == 0
    assert run(loaded, "report", "overview", "--output", tmp_path / "report") == 0
    sql_row, report_row = (
        spark.read.parquet(str(path)).first() for path in tmp_path.iterdir()
    )
    assert sql_row.total_gwh == pytest.approx(report_row.total_gwh)


def test_compact_and_export_write_all_partitions(loaded, tmp_path):
    assert run(loaded, "compact") == run(loaded, "export", tmp_path) == 0
    assert (
        len(loaded.staging_archive.partitions())
        == len(list(tmp_path.glob("*=2024*")))
        == 6
    )


def test_train_requires_holdout_date_and_saves_model(loaded):
    with pytest.raises(SystemExit, match="--hold-out-from"):
        run(loaded, "train", "day_ahead")
    assert run(loaded, "train", "day_ahead", "--hold-out-from", "2024-05-01") == 0
    assert list_data_files(loaded.model_path("day_ahead"), "weights/*.parquet")
    assert run(loaded, "predict", "2024-07-01") == 0
    assert (
        loaded.forecasts.read()
        .filter("actual_kwh IS NULL AND forecast_kwh > 0")
        .count()
        > 48
    )


def test_failed_checks_fail_command_without_blocking_load(warehouse, capsys):
    write_csv_file(
        Path(warehouse.root, "landing"), JANUARY, csv_line(1), csv_line("abc")
    )
    assert run(warehouse, "refresh", "--run-date", "2024-02-15", "--strict") == FAILED
    assert not list_data_files(warehouse.root)

    assert run(warehouse, "refresh", "--run-date", "2024-02-15") == FAILED
    assert warehouse.monthly.read().count() == 1
    assert run(warehouse, "check") == FAILED
    assert "row_count_sanity" in capsys.readouterr().out
    assert run(warehouse, "check", "--disable", "custom") == 0


def test_republished_files_and_late_readings_propagate_to_marts(
    warehouse, frames, tmp_path
):
    write_csv_file(Path(warehouse.root, "landing"), JANUARY, csv_line(9, 9))
    write_csv_file(tmp_path / "republished", JANUARY, csv_line(1, 1))
    frames.corrections(make_reading(5.0)).write.parquet(str(tmp_path / "late"))

    assert run(warehouse, "ingest") == 0
    assert collect_sorted_rows(warehouse.raw.read(), "tp1") == [(9.0,)]
    assert run(warehouse, "reload", tmp_path / "republished") == 0
    run(warehouse, "resume", "2024-01-01", "2024-01-31")
    assert run(warehouse, "merge", tmp_path / "late", "late-1") == 0
    assert collect_sorted_rows(warehouse.monthly.read(), "total_kwh") == [(6.0,)]


def test_correct_command_fails_if_file_has_not_landed(warehouse):
    assert run(warehouse, "correct", "202401_rev1_Generation_MD.csv", "rev1") == FAILED


def test_layout_drift_of_landed_files_matches_catalogue(
    spark, loaded, delivery, tmp_path
):
    assert run(loaded, "layout", "--output", tmp_path / "drift") == 0
    drift_df = spark.read.parquet(str(tmp_path / "drift"))
    assert collect_sorted_rows(drift_df) == collect_sorted_rows(
        file_layout_drift(spark, delivery)
    )


def test_stream_command_stops_after_processing_available_data(
    warehouse, frames, tmp_path
):
    frames.raw(make_raw_row(), make_raw_row(day=None)).write.parquet(
        str(tmp_path / "feed")
    )
    assert run(warehouse, "stream", "staging", tmp_path / "feed") == 0
    assert warehouse.stream_staging.read().count() == 1
    assert warehouse.stream_undated_rows.read().count() == 1

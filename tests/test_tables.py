from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from meterflow.dates import DateWindow
from meterflow.functions.fuel import FUEL_TYPES
from meterflow.jobs import loads
from meterflow.runtime import default_setting
from meterflow.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_day_readings, make_reading
from tests.compare import collect_sorted_rows

FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
LATER = date(2024, 2, 1)


@pytest.fixture
def table(warehouse, frames):
    days = FIRST, SECOND, LATER
    warehouse.staging.overwrite(
        frames.staged(*(make_reading(1.0, day) for day in days))
    )
    return warehouse.staging


def readings(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "trading_date", "generation_kwh")


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.facts.read().schema == warehouse.facts.schema
    assert warehouse.facts.read_months(["202401"]).isEmpty()


def test_replace_partitions_overwrites_only_batch_dates(table, frames):
    other_files = list_data_files(table.path) - list_data_files(
        table.path, f"*{FIRST}/*"
    )
    table.replace_partitions(frames.staged(make_reading(5.0, FIRST, unit="B")))
    table.replace_partitions(frames.staged())
    assert readings(table) == [(FIRST, 5), (SECOND, 1), (LATER, 1)]
    assert other_files < list_data_files(table.path)


def test_reload_partitions_clears_requested_dates_missing_from_batch(table, frames):
    table.reload_partitions(
        [str(FIRST), str(SECOND)], frames.staged(make_reading(5.0, FIRST))
    )
    assert readings(table) == [(FIRST, 5), (LATER, 1)]


def test_overwrite_replaces_all_partitions(table, frames):
    table.overwrite(frames.staged(make_reading(5.0, FIRST)))
    assert readings(table) == [(FIRST, 5)]


@pytest.mark.parametrize("write", ["replace_partitions", "overwrite"])
def test_failed_write_leaves_table_unchanged(table, frames, write):
    rows_before = readings(table)
    single_partition_df = frames.staged(make_reading()).coalesce(1)
    failing_df = single_partition_df.withColumn(
        "generation_kwh", F.col("gen_code").cast("double")
    )
    with pytest.raises(NumberFormatException):
        getattr(table, write)(failing_df)
    assert readings(table) == rows_before


@pytest.mark.parametrize("name", ["staging", "plants"])
def test_failure_during_file_write_preserves_existing_rows(warehouse, table, name):
    loads.rebuild_plants(warehouse, table.read())
    target_table = getattr(warehouse, name)
    rows_before = collect_sorted_rows(target_table.read())
    invalid_cast = F.col("gen_code").cast("int").cast("string")
    with pytest.raises(NumberFormatException):
        target_table.overwrite(
            target_table.read(), lambda df: df.withColumn("site_code", invalid_cast)
        )
    assert collect_sorted_rows(target_table.read()) == rows_before != []

    target_table.overwrite(target_table.read().limit(0))
    assert target_table.read().isEmpty()


def test_read_window_lists_files_only_for_overlapping_months(table):
    window_df = table.read_window(DateWindow(SECOND, date(2024, 1, 31)))
    assert collect_sorted_rows(window_df, "trading_date") == [(SECOND,)]
    assert not any(str(LATER) in file for file in window_df.inputFiles())


def test_small_partition_is_written_as_one_file_sorted_by_fuel(warehouse, frames):
    days = [FIRST + timedelta(n) for n in range(100)]
    daily_batches = [
        make_day_readings([1.0, 2.0], day, unit=fuel, fuel=fuel)
        for fuel in FUEL_TYPES
        for day in days
    ]
    loads.load_facts(
        warehouse, frames.staged(*(row for batch in daily_batches for row in batch))
    )
    files = list_data_files(warehouse.facts.path)
    assert sorted(file.parent.name for file in files) == [
        f"trading_date={day}" for day in days
    ]
    for file in files:
        assert pq.ParquetFile(file).read()["fuel_type"].to_pylist() == sorted(
            FUEL_TYPES * 2
        )


def test_stored_fact_row_is_smaller_than_its_id_string(warehouse, frames):
    rows = [
        row for n in range(200) for row in make_day_readings([1.0] * 48, unit=f"U{n}")
    ]
    loads.load_facts(warehouse, frames.staged(*rows))
    assert sum(
        file.stat().st_size for file in list_data_files(warehouse.facts.path)
    ) < 24 * len(rows)


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    columns = {name: F.lit(value) for name, value in make_reading().items()}
    skewed_df = spark.range(0, 40_000, 1, 8).withColumns(
        columns | {"generation_kwh": F.rand(1)}
    )
    with default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    ):
        warehouse.staging.overwrite(skewed_df)
    assert len(list_data_files(warehouse.staging.path)) >= 4
    assert warehouse.staging.read().count() == 40_000


def test_skewed_fact_partition_is_split_by_unit_and_deduplicated(
    warehouse, frames, monkeypatch
):
    monkeypatch.setattr("meterflow.plans.facts.READINGS_PER_FILE", 10)
    units = [None, *(f"U{n}" for n in range(99))]
    kwh_by_fuel = {"Gas": 1.0, "Wind": 2.0}
    rows = [
        make_reading(kwh, unit=unit, fuel=fuel)
        for fuel, kwh in kwh_by_fuel.items()
        for unit in units
    ]
    loads.load_facts(warehouse, frames.staged(*rows))
    assert len(list_data_files(warehouse.facts.path)) >= 8
    assert collect_sorted_rows(warehouse.facts.read(), "fuel_type") == [
        ("Wind",)
    ] * len(units)


@pytest.mark.parametrize("label", ["", "../core", "a/b", "*"])
def test_write_partition_rejects_unsafe_labels(warehouse, frames, label):
    with pytest.raises(ValueError, match="partition label"):
        warehouse.corrections.write_partition(label, frames.corrections())


def test_registered_tables_are_queryable_by_layer_and_include_new_partitions(
    spark, warehouse, frames
):
    loads.load_facts(warehouse, frames.staged(make_reading(1.0, FIRST)))
    assert warehouse.register_tables("trial_") == ["trial_core.fct_generation"]
    assert spark.table("trial_core.fct_generation").count() == 1

    next_run_warehouse = Warehouse(spark, warehouse.root)
    staged_rows = [make_reading(2.0, FIRST), make_reading(2.0, LATER)]
    loads.load_facts(next_run_warehouse, frames.staged(*staged_rows))
    loads.rebuild_plants(next_run_warehouse, frames.staged(*staged_rows))
    assert collect_sorted_rows(
        spark.table("trial_core.dim_plant")
    ) == collect_sorted_rows(warehouse.plants.read())
    assert collect_sorted_rows(
        spark.sql("SELECT sum(generation_kwh) FROM trial_core.fct_generation")
    ) == [(4,)]
    columns = spark.catalog.listColumns("trial_core.fct_generation")
    assert all(column.description for column in columns)

    other_warehouse = Warehouse(spark, f"{warehouse.root}-other")
    loads.load_facts(other_warehouse, frames.staged(make_reading()))
    with pytest.raises(ValueError, match="already names another table"):
        other_warehouse.register_tables("trial_")


def test_failed_training_preserves_active_model(warehouse):
    with pytest.raises(FileNotFoundError, match="no day_ahead model"):
        warehouse.model_path("day_ahead")
    with warehouse.new_model("day_ahead") as first_path:
        Path(first_path, "weights").write_text("good")

    with pytest.raises(RuntimeError), warehouse.new_model("day_ahead") as failed_path:
        Path(failed_path, "weights").write_text("half")
        raise RuntimeError("the training stopped")
    assert Path(warehouse.model_path("day_ahead"), "weights").read_text() == "good"

    for _ in range(10):
        with warehouse.new_model("day_ahead") as latest_path:
            assert not any(Path(latest_path).iterdir())
        assert warehouse.model_path("day_ahead") == latest_path
    assert Path(first_path, "weights").read_text() == "good"

"""Check that jobs scale to a large cluster by inspecting query plans and shuffle sizes."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.analytics import network, units
from meterflow.audits.revisions import repeated_keys
from meterflow.dates import DateWindow
from meterflow.plans.facts import (
    build_facts,
    build_fact_days,
    fact_rows,
    find_fact_changes,
)
from meterflow.plans.marts import summarise_staged
from meterflow.plans.staging import stage_readings
from meterflow.plans.unit_days import build_staged_unit_days
from meterflow.reports import queries as reports
from meterflow.runtime import default_setting, materialize
from meterflow.sources.inputs import read_raw, read_staged
from tests.builders import make_day_readings, make_reading
from tests.compare import collect_sorted_rows
from tests.deliveries import write_input_tables
from tests.test_queries import QUERIES

READ_ONLY_QUERIES = [
    n for n, query in QUERIES.items() if not re.search("jobs|stream", query.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, delivery, plan_of, name):
    plan = plan_of(QUERIES[name](spark, delivery))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_staging_avoids_shuffle_and_pushes_down_month_filter(spark, delivery, plan_of):
    march = DateWindow(date(2024, 3, 1), date(2024, 3, 31))
    plan = plan_of(stage_readings(read_raw(spark, delivery), march))
    assert "Exchange" not in plan
    assert "StringContains(trading_date,2024-03-)" in plan


def test_fuel_report_uses_single_scan_with_column_pruning(spark, delivery, plan_of):
    plan = plan_of(reports.fuel_share(spark, delivery))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    expected_columns = [
        "gen_code",
        "trading_date",
        "trading_period",
        "generation_kwh",
        "fuel_type",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


@pytest.mark.parametrize(
    "job",
    [
        build_facts,
        network.point_totals,
        summarise_staged,
        repeated_keys,
        pytest.param(
            lambda staged_df: units.utilisation(build_staged_unit_days(staged_df)),
            id="utilisation",
        ),
    ],
)
def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, plan_of, job):
    num_partitions = 4
    columns = {name: F.lit(value) for name, value in make_reading().items()}
    duplicates_df = spark.range(0, 200_000, 1, num_partitions).withColumns(
        columns | {"generation_kwh": F.rand(1)}
    )
    result_df = job(duplicates_df)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert len(result_df.collect()) == 1
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(result_df)
    )
    assert max(map(float, shuffle_row_counts)) == num_partitions


def max_shuffle_rows(plan: str) -> float:
    return max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


@pytest.mark.parametrize(
    "name", ["reload_keeps_corrections", "merge_corrections_into_facts"]
)
def test_corrected_facts_are_labelled_without_shuffling_every_row(
    spark, tmp_path, plan_of, name
):
    staged_rows = [
        row
        for unit in ("A1", "B", None)
        for row in make_day_readings([1.0] * 48, unit=unit)
    ]
    corrections = [make_reading(2.0, fuel="Gas"), make_reading(period=50)]
    input_dir = write_input_tables(
        tmp_path, staged_readings=staged_rows, reading_corrections=corrections
    )
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result_df = QUERIES[name](spark, input_dir)
        labels = [row[-1] for row in result_df.collect()]
    assert len(labels) == len(staged_rows) + 1
    assert sum(label not in ("kept", "stored") for label in labels) == len(corrections)
    assert max_shuffle_rows(plan_of(result_df)) < 10


def test_find_fact_changes_shuffles_each_join_side_once(spark, frames, plan_of):
    existing_df = frames.staged(
        make_reading(), make_reading(unit=None), make_reading(5.0, unit="")
    )
    updates_df = frames.staged(
        *(make_reading(2.0, unit=unit) for unit in ("B", None, ""))
    )
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        changes_df = find_fact_changes(
            existing_df, materialize(build_fact_days(updates_df))
        )
        assert len(re.findall(r"\(\d+\) Exchange", plan_of(changes_df))) == 2
        assert dict(collect_sorted_rows(changes_df, "gen_code", "old_kwh")) == {
            "B": None,
            None: 1.0,
        }


def test_repeated_keys_are_found_in_single_scan(spark, delivery, plan_of):
    plan = plan_of(repeated_keys(read_staged(spark, delivery)))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_task_retries_during_write_do_not_lose_or_duplicate_rows(warehouse, frames):
    days = DateWindow(date(2024, 1, 1), date(2024, 1, 2)).dates()
    rows = [
        r
        for day in days
        for n in range(300)
        for r in make_day_readings([1.0] * 48, day, unit=f"U{n}")
    ]
    staged_df = frames.staged(
        *rows, *(make_reading(day=day, fuel="Wood") for day in days)
    )

    @F.udf("string", useArrow=False)
    def fail_once_on_last_fuel(fuel: str) -> str:
        if fuel == "Wood" and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return fuel

    def expand_with_failure(vectors_df: DataFrame) -> DataFrame:
        return fact_rows(vectors_df).withColumn(
            "fuel_type", fail_once_on_last_fuel("fuel_type")
        )

    warehouse.facts.replace_partitions(build_fact_days(staged_df), fact_rows)
    warehouse.facts.replace_partitions(
        build_fact_days(warehouse.facts.read()), expand_with_failure
    )
    assert collect_sorted_rows(warehouse.facts.read()) == collect_sorted_rows(
        build_facts(staged_df)
    )

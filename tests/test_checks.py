from math import nan

import pytest
from pyspark.sql import functions as F

from meterflow.plans.facts import build_facts
from meterflow.quality.checks import (
    CHECK_KINDS,
    CheckPolicy,
    TableCheck,
    run_checks,
    split_valid_invalid,
)
from meterflow.quality.suites import (
    CHECKS_BY_TABLE,
    FACT_CHECKS,
    PLANT_CHECKS,
    READING_CHECKS,
    STAGING_CHECKS,
    check_report,
)
from tests.builders import make_reading
from tests.compare import collect_sorted_rows

REQUIRED_COLUMNS = "trading_date trading_period gen_code fuel_type generation_kwh trading_month".split()


def make_valid_rows(
    count: int = 1000, periods: int = 48, unknown: int = 10
) -> list[dict]:
    """Build readings that, by default, are exactly at the threshold of each table check."""
    fuels = ["Unknown"] * unknown + ["Gas"] * (count - unknown)
    return [
        make_reading(period=i % periods + 1, fuel=fuel) for i, fuel in enumerate(fuels)
    ]


def failures(df, checks) -> list[tuple]:
    failed_df = run_checks(df, checks).filter("NOT passed")
    return collect_sorted_rows(failed_df, "check_name", "column_name", "failures")


def test_twenty_checks_are_declared():
    assert sum(map(len, CHECKS_BY_TABLE.values())) == 20


def test_checks_pass_at_exact_thresholds(frames):
    assert failures(frames.staged(*make_valid_rows()), STAGING_CHECKS) == []


@pytest.mark.parametrize(
    "check, column, value",
    [
        *(("not_null", column, None) for column in REQUIRED_COLUMNS),
        ("min", "trading_period", 0),
        ("max", "trading_period", 51),
        ("non_negative", "generation_kwh", -0.01),
        ("non_negative", "generation_kwh", nan),
        ("accepted_values", "fuel_type", "hydro"),
    ],
)
def test_invalid_value_fails_only_corresponding_check(frames, check, column, value):
    staged_df = frames.staged(*make_valid_rows(), make_reading() | {column: value})
    assert failures(staged_df, STAGING_CHECKS) == [(check, column, 1)]


@pytest.mark.parametrize(
    "check, shape",
    [
        ("row_count_sanity", {"count": 999, "unknown": 0}),
        ("all_trading_periods_present", {"periods": 47}),
        ("fuel_type_standardization", {"unknown": 11}),
    ],
)
def test_table_checks_fail_just_past_threshold(frames, check, shape):
    assert failures(frames.staged(*make_valid_rows(**shape)), STAGING_CHECKS) == [
        (check, None, 1)
    ]


def test_empty_table_fails_size_checks_without_division_by_zero(frames):
    failed_checks = [name for name, *_ in failures(frames.staged(), STAGING_CHECKS)]
    assert failed_checks == ["all_trading_periods_present", "row_count_sanity"]


def test_unique_check_counts_duplicated_values_and_ignores_nulls(frames):
    facts_df = build_facts(frames.staged(make_reading(-1.0), make_reading(unit=None)))
    assert failures(facts_df.union(facts_df).union(facts_df), FACT_CHECKS) == [
        ("non_negative", "generation_kwh", 3),
        ("not_null", "generation_id", 3),
        ("unique", "generation_id", 1),
    ]


def test_unique_check_detects_id_collisions_and_accepts_arbitrary_distinct_ids(frames):
    facts_df = build_facts(
        frames.staged(make_reading(), make_reading(day="2025-05-05", unit="B"))
    )
    assert (
        failures(facts_df.withColumn("generation_id", facts_df.gen_code), FACT_CHECKS)
        == []
    )
    duplicate_ids_df = facts_df.withColumn("generation_id", facts_df.site_code)
    assert failures(duplicate_ids_df, FACT_CHECKS) == [("unique", "generation_id", 1)]


def test_valid_facts_are_checked_and_counted_in_one_pass(spark, frames):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(lambda: rows_read.add(1) or True, "boolean", useArrow=False)
    facts_df = build_facts(frames.staged(make_reading(), make_reading(unit="B")))
    result_df = run_checks(
        facts_df.filter(count_rows_udf.asNondeterministic()()), FACT_CHECKS
    )
    assert collect_sorted_rows(result_df, "passed", "row_count") == [(True, 2)] * 3
    assert rows_read.value == 2


def test_every_dimension_check_can_fail(frames):
    plants_df = frames.staged(
        make_reading(site_code=None), make_reading(fuel=None), make_reading(unit=None)
    )
    assert [count for *_, count in failures(plants_df, PLANT_CHECKS)] == [1, 1, 1, 1]


def test_custom_check_compares_aggregate_with_expected_value(frames):
    checks = [TableCheck(f"total_{kwh}", "sum(generation_kwh)", kwh) for kwh in (3, 4)]
    assert failures(frames.staged(make_reading(3.0)), checks) == [("total_4", None, 1)]


def test_policy_disables_checks_by_kind(frames):
    def get_executed_checks(*disabled_kinds: str) -> list[tuple]:
        policy = CheckPolicy(frozenset(disabled_kinds))
        return collect_sorted_rows(
            check_report("dim_plant", frames.staged(), policy), "check_name"
        )

    assert get_executed_checks("not_null") == [("unique",)]
    assert get_executed_checks(*CHECK_KINDS) == []
    with pytest.raises(ValueError, match="notnull"):
        get_executed_checks("notnull")


def test_split_preserves_all_rows_and_lists_every_failed_check(frames):
    invalid_row = make_reading(nan, period=51, unit=None)
    valid_df, invalid_df = split_valid_invalid(
        frames.corrections(make_reading(), invalid_row, invalid_row), READING_CHECKS
    )
    assert valid_df.count() == 1
    labels = "gen_code:not_null,generation_kwh:non_negative,trading_period:max"
    assert collect_sorted_rows(invalid_df, "failed_checks") == [(labels,), (labels,)]

"""The twenty data quality checks that the warehouse tables must pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.fuel import FUEL_TYPES, UNKNOWN
from meterflow.plans.facts import day_may_repeat_ids
from meterflow.quality.checks import (
    ALL_CHECKS,
    Check,
    CheckPolicy,
    TableCheck,
    UniqueCheck,
    accepted_values,
    all_pass,
    at_least,
    at_most,
    non_negative,
    not_null,
    run_checks,
)
from meterflow.schema import MAX_PERIODS, NORMAL_PERIODS, UNIT_DAY

MIN_ROWS = 1000
MAX_UNKNOWN_PCT = 1

# Row-level checks that apply to both staged readings and corrections.
READING_CHECKS = (
    not_null("trading_date"),
    not_null("trading_period"),
    not_null("gen_code"),
    not_null("fuel_type"),
    not_null("generation_kwh"),
    not_null("trading_month"),
    at_least("trading_period", 1),
    at_most("trading_period", MAX_PERIODS),
    non_negative("generation_kwh"),
    accepted_values("fuel_type", FUEL_TYPES),
)
FUEL_MAPPING_CHECK = TableCheck(
    "fuel_type_standardization",
    f"100 * count_if(fuel_type = '{UNKNOWN}') <= {MAX_UNKNOWN_PCT} * count(*)",
)
STAGING_CHECKS = (
    *READING_CHECKS,
    TableCheck("row_count_sanity", f"count(*) >= {MIN_ROWS}"),
    TableCheck(
        "all_trading_periods_present",
        f"count(DISTINCT trading_period) >= {NORMAL_PERIODS}",
    ),
    FUEL_MAPPING_CHECK,
)
FACT_CHECKS = (
    not_null("generation_id"),
    UniqueCheck("generation_id", by=UNIT_DAY, may_repeat=day_may_repeat_ids),
    non_negative("generation_kwh"),
)
PLANT_CHECKS = (
    not_null("gen_code"),
    UniqueCheck("gen_code"),
    not_null("site_code"),
    not_null("fuel_type"),
)

CHECKS_BY_TABLE: dict[str, Sequence[Check]] = {
    "stg_generation": STAGING_CHECKS,
    "fct_generation": FACT_CHECKS,
    "dim_plant": PLANT_CHECKS,
}
CHECKS_BY_INPUT_TABLE: dict[str, Sequence[Check]] = {
    "staged_readings": STAGING_CHECKS,
    "reading_corrections": STAGING_CHECKS,
}


def check_report(
    table_name: str, df: DataFrame, policy: CheckPolicy = ALL_CHECKS
) -> DataFrame:
    """Run the checks that are defined for `table_name` and enabled by `policy`."""
    checks = policy.select((CHECKS_BY_TABLE | CHECKS_BY_INPUT_TABLE)[table_name])
    return run_checks(df, checks).select(F.lit(table_name).alias("asset"), "*")


def staging_health_by_month(staged: DataFrame) -> DataFrame:
    """Run the staging checks per month, so table-wide aggregates cannot mask a failing month."""
    return staged.groupBy("trading_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trading_period").cast("int").alias("distinct_periods"),
        F.count_if(F.col("fuel_type") == UNKNOWN).alias("unknown_rows"),
        F.count_if(F.isnull("gen_code")).alias("null_unit_rows"),
        all_pass(STAGING_CHECKS).alias("passed"),
    )

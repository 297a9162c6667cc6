"""End-to-end runs of each batch job against a directory of input tables.

Each function creates a temporary warehouse, runs one job on it and returns the stored output. Use
them to test a job on new input data without modifying the production warehouse.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.audits.revisions import facts_by_file
from meterflow.dates import HISTORY, DateWindow
from meterflow.functions.calendar import month_start, utc_date
from meterflow.jobs import corrections, ingest, loads, maintenance
from meterflow.plans.facts import (
    FUEL,
    FUEL_AND_SITE,
    build_fact_days,
    with_upsert_outcomes,
)
from meterflow.plans.marts import compute_control_totals, summarise_staged
from meterflow.quality.checks import ALL_CHECKS, CheckPolicy
from meterflow.quality.suites import check_report
from meterflow.runtime import materialize, run_concurrently, create_scratch_folder
from meterflow.schema import READING_KEY
from meterflow.sources import catalogue
from meterflow.sources.inputs import (
    read_catalogue,
    read_corrections,
    read_raw,
    read_staged,
)
from meterflow.sources.landing import LandingFolder
from meterflow.sources.metastore import catalog_name
from meterflow.sources.table import Table
from meterflow.sources.warehouse import Warehouse
from meterflow.sources.wide_csv import bad_lines, parse_lines, read_export

RUN_DATE = date(2024, 4, 15)
MARCH_2024 = DateWindow(date(2024, 3, 1), date(2024, 3, 31))
FEBRUARY_TO_MARCH_2024 = DateWindow(date(2024, 2, 1), date(2024, 3, 31))
FEBRUARY_TO_APRIL_2024 = DateWindow(date(2024, 2, 1), date(2024, 4, 30))
MARCH_TO_APRIL_2024 = DateWindow(date(2024, 3, 1), date(2024, 4, 30))

_LOAD_ID = "delivery"
_FACT_VALUES = (*READING_KEY, "site_code", "fuel_type", "tech_code", "generation_kwh")


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to land every published version in an empty folder and return outcomes and sizes."""
    landing = LandingFolder.scratch(spark)
    outcomes = landing.land(*read_catalogue(spark, data_dir))
    sizes = landing.sizes().withColumn("outcome", F.lit("landed"))
    with_sizes = outcomes.join(sizes, ["file_name", "outcome"], "left").fillna(0)
    return with_sizes.select(
        "file_id", "file_name", "outcome", "line_count", "char_count"
    )


def read_monthly_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the raw table from a folder containing both monthly files and unrelated files."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.scratch(spark)
    landing.land(*read_catalogue(spark, data_dir), suffix="")
    ingest.rebuild_raw(warehouse, landing, strict)
    return warehouse.raw.read().drop("landed_at")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the monthly file lines excluded from staging for an invalid number or date."""
    versions, lines = read_catalogue(spark, data_dir)
    landed = catalogue.get_version_lines(catalogue.get_first_versions(versions), lines)
    quarantine = Warehouse.scratch(spark).bad_lines
    quarantine.overwrite(bad_lines(parse_lines(landed)))
    return quarantine.read()


def reload_republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's raw row count and energy before and after loading its latest version."""
    versions, lines = read_catalogue(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.scratch(spark)
    republished = LandingFolder.scratch(spark)

    def get_totals(tag: str) -> DataFrame:
        totals = ingest.file_totals(warehouse.raw.read())
        return totals.selectExpr(
            "file_name", f"raw_rows AS {tag}_rows", f"total_kwh AS {tag}_kwh"
        )

    run_concurrently(
        spark,
        partial(landing.land, versions, lines),
        partial(republished.land, catalogue.get_republished_versions(versions), lines),
    )
    ingest.ingest_new_files(warehouse, landing)
    old_totals = materialize(get_totals("old"))
    ingest.reload_files(warehouse, republished, republished.file_names())
    return (
        catalogue.get_first_versions(versions)
        .join(old_totals, "file_name", "left")
        .join(get_totals("new"), "file_name", "left")
        .select("file_name", "versions", "old_rows", "new_rows", "old_kwh", "new_kwh")
        .fillna(0)
    )


def trace_facts_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage per ingested file: landing time, totals and contribution to the facts."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.scratch(spark)
    landing.land(*read_catalogue(spark, data_dir))
    ingest.ingest_new_files(warehouse, landing)
    lineage = facts_by_file(warehouse.raw.read())
    return warehouse.ingested_files.read().join(lineage, "file_name", "left").fillna(0)


def stage_generation(
    spark: SparkSession, data_dir: str, window: DateWindow = HISTORY
) -> DataFrame:
    """Load and validate the staging table from the raw rows, quarantining undated rows."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir)
    run_concurrently(
        spark,
        partial(loads.load_staging, warehouse, raw, window),
        partial(loads.quarantine_undated_rows, warehouse, raw),
    )
    loads.check_tables(warehouse, warehouse.staging)
    return warehouse.staging.read()


def build_generation_fact(
    spark: SparkSession, data_dir: str, window: DateWindow = HISTORY
) -> DataFrame:
    """Load and validate the fact table from the staged readings."""
    warehouse = Warehouse.scratch(spark)
    loads.load_facts(warehouse, read_staged(spark, data_dir), window)
    loads.check_tables(warehouse, warehouse.facts)
    return warehouse.facts.read()


def build_plant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the dimension with each unit's latest site, fuel and technology."""
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_plants(warehouse, read_staged(spark, data_dir))
    loads.check_tables(warehouse, warehouse.plants)
    return warehouse.plants.read().drop("first_date", "latest_date", "latest_period")


def plant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of each unit's site, fuel and technology."""
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_plant_history(warehouse, read_staged(spark, data_dir))
    return warehouse.plant_history.read()


def _stored_mart(
    warehouse: Warehouse, mart: Table, data_dir: str, attributes: Sequence[str] = FUEL
) -> DataFrame:
    build_mart = loads.mart_plans(warehouse)[mart]
    mart.overwrite(
        build_mart(summarise_staged(read_staged(warehouse.spark, data_dir), attributes))
    )
    return mart.read()


def mart_generation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of energy and reporting units per month and fuel."""
    warehouse = Warehouse.scratch(spark)
    return _stored_mart(warehouse, warehouse.monthly, data_dir)


def mart_renewable_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of renewable share per month."""
    warehouse = Warehouse.scratch(spark)
    return _stored_mart(warehouse, warehouse.renewable, data_dir)


def mart_plant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that ranks site and fuel pairs within each month."""
    warehouse = Warehouse.scratch(spark)
    return _stored_mart(warehouse, warehouse.ranking, data_dir, FUEL_AND_SITE)


def mart_seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of energy per season and fuel."""
    warehouse = Warehouse.scratch(spark)
    return _stored_mart(warehouse, warehouse.seasonal, data_dir)


def check_staging_tables(
    spark: SparkSession, data_dir: str, policy: CheckPolicy = ALL_CHECKS
) -> DataFrame:
    """Run the staging checks on staged readings and incoming corrections, and save the results."""
    staged_report = check_report(
        "staged_readings", read_staged(spark, data_dir), policy
    )
    incoming_report = check_report(
        "reading_corrections", read_corrections(spark, data_dir), policy
    )
    results = Warehouse.scratch(spark).check_results
    results.replace_partitions(staged_report.union(incoming_report))
    return results.read()


def check_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the fact table and plant dimension, and return the saved check results."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    run_concurrently(
        spark,
        partial(loads.load_facts, warehouse, staged),
        partial(loads.rebuild_plants, warehouse, staged),
    )
    loads.check_tables(warehouse, warehouse.facts, warehouse.plants)
    return warehouse.check_results.read()


def quarantine_failing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the corrections that fail validation and return them with their failed checks."""
    warehouse = Warehouse.scratch(spark)
    corrections.validate_corrections(
        warehouse, read_corrections(spark, data_dir), _LOAD_ID
    )
    return warehouse.rejected_corrections.read().drop("load_id")


def _before_refresh(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[Warehouse, LandingFolder]:
    """Seed a warehouse with staging and facts, and land the files published before `run_date`."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.scratch(spark)
    staged, (versions, lines) = read_staged(spark, data_dir), read_catalogue(
        spark, data_dir
    )
    run_concurrently(
        spark,
        partial(warehouse.staging.overwrite, staged),
        partial(loads.load_facts, warehouse, staged),
        partial(
            landing.land, versions.filter(utc_date("published_at") < run_date), lines
        ),
    )
    return warehouse, landing


def replace_staging_dates(
    spark: SparkSession, data_dir: str, window: DateWindow = FEBRUARY_TO_APRIL_2024
) -> DataFrame:
    """Overwrite staging dates that have raw rows in `window`; return totals per date and fuel."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging.overwrite(read_staged(spark, data_dir))
    loads.load_staging(warehouse, read_raw(spark, data_dir), window)
    totals = compute_control_totals(
        warehouse.staging.read(), "trading_date", "fuel_type"
    )
    return totals.select("trading_date", "fuel_type", "row_count", "total_kwh")


def clear_and_reload_facts(
    spark: SparkSession, data_dir: str, window: DateWindow = FEBRUARY_TO_MARCH_2024
) -> DataFrame:
    """Clear the facts in `window`, reload them from the raw rows and return totals per date."""
    warehouse = Warehouse.scratch(spark)
    loads.load_facts(warehouse, read_staged(spark, data_dir))
    loads.load_raw_facts(warehouse, read_raw(spark, data_dir), window, clear=True)
    daily_totals = compute_control_totals(warehouse.facts.read(), "trading_date")
    return daily_totals.selectExpr(
        "trading_date", "row_count AS fact_rows", "units", "total_kwh"
    )


def refresh_changed_mart_months(
    spark: SparkSession, data_dir: str, window: DateWindow = MARCH_TO_APRIL_2024
) -> DataFrame:
    """Return the monthly mart after refreshing only the months with raw readings in `window`."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir)
    loads.load_facts(warehouse, read_staged(spark, data_dir))
    loads.load_marts(warehouse)

    loads.load_raw_facts(warehouse, raw, window)
    months = corrections.months_with_readings(raw, window)
    loads.load_marts(warehouse, months)
    is_refreshed = F.col("trading_month").isin(months)
    return (
        warehouse.monthly.read().drop("total_gwh").withColumn("refreshed", is_refreshed)
    )


def apply_late_correction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving correction files and return the facts that were added or increased."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir)
    originals = raw.filter(~catalogue.is_correction_file())
    run_concurrently(
        spark,
        partial(loads.load_staging, warehouse, originals),
        partial(loads.load_raw_facts, warehouse, originals),
    )
    months = corrections.months_with_readings(
        raw.filter(catalogue.is_correction_file())
    )
    changes = corrections.reprocess_months(warehouse, raw, months, _LOAD_ID)
    return changes.selectExpr(*READING_KEY, "old_kwh", "generation_kwh AS new_kwh")


def merge_corrections_into_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections and return every fact labelled as inserted, updated or kept."""
    warehouse = Warehouse.scratch(spark)
    loads.load_facts(warehouse, read_staged(spark, data_dir))
    changes = corrections.merge_corrections(
        warehouse, read_corrections(spark, data_dir), _LOAD_ID
    )
    return with_upsert_outcomes(warehouse.facts.read(), changes).select(
        *_FACT_VALUES, "outcome"
    )


def reload_keeps_corrections(
    spark: SparkSession, data_dir: str, window: DateWindow = FEBRUARY_TO_MARCH_2024
) -> DataFrame:
    """Merge corrections, reload `window`, reapply them and return every fact with its origin."""
    warehouse = Warehouse.scratch(spark)
    loads.load_facts(warehouse, read_staged(spark, data_dir))
    merged = corrections.merge_corrections(
        warehouse, read_corrections(spark, data_dir), _LOAD_ID
    )
    loads.load_raw_facts(warehouse, read_raw(spark, data_dir), window, clear=True)
    reapplied = loads.reapply_corrections(warehouse, window.months())

    corrected = merged.filter(~window.contains()).unionByName(reapplied)
    load_origin = F.when(window.contains(), "reloaded").otherwise("stored")
    origin = (
        F.when(F.col("outcome") == "kept", load_origin)
        .otherwise("correction")
        .alias("origin")
    )
    return with_upsert_outcomes(warehouse.facts.read(), corrected).select(
        *_FACT_VALUES, origin
    )


def compact_staging_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact staging into monthly partitions and return the verified control totals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging.overwrite(read_staged(spark, data_dir))
    return maintenance.compact_staging(warehouse)


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts to monthly wide-format CSV files and read them back."""
    path = create_scratch_folder(spark, "export")
    maintenance.export_fact_days(build_fact_days(read_staged(spark, data_dir)), path)
    return read_export(spark, path)

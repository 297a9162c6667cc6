"""Audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.audits import cells, files, gaps, revisions, sketches
from meterflow.dates import HISTORY, DateWindow
from meterflow.plans.staging import stage_readings
from meterflow.plans.unit_days import build_raw_unit_days
from meterflow.quality.suites import staging_health_by_month
from meterflow.sources.catalogue import get_first_versions, get_version_lines
from meterflow.sources.inputs import (
    read_catalogue,
    read_corrections,
    read_raw,
    read_staged,
)
from meterflow.sources.warehouse import Warehouse


def month_coverage(
    spark: SparkSession, data_dir: str, window: DateWindow = HISTORY
) -> DataFrame:
    """Report whether each month in the window has landed and been staged."""
    return files.compute_month_coverage(
        *read_catalogue(spark, data_dir), read_staged(spark, data_dir), window
    )


def file_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, added and reordered columns and short and long lines per landed file."""
    versions, lines = read_catalogue(spark, data_dir)
    landed = get_first_versions(versions)
    return files.detect_schema_drift(landed, get_version_lines(landed, lines))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months it takes for all of a month's rows to land."""
    return files.arrival_lags(read_raw(spark, data_dir))


def check_staging_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging checks on each month of raw data."""
    return staging_health_by_month(stage_readings(read_raw(spark, data_dir)))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw cells with the fact rows they produce."""
    return cells.cell_balance(read_raw(spark, data_dir))


def unmapped_fuel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel codes missing from the code mapping, with the data volume of each."""
    return cells.unmapped_codes(read_raw(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 57 raw columns."""
    return cells.column_profile(read_raw(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys in staging by cause, and the energy excluded from the facts."""
    return revisions.repeated_keys(read_staged(spark, data_dir))


def ignored_downward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy overstated by keeping the maximum reading over later downward corrections."""
    return revisions.overstated_energy(read_raw(spark, data_dir))


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how reloading the raw rows would change the facts for already staged dates."""
    return revisions.compute_reload_impact(
        read_staged(spark, data_dir), read_raw(spark, data_dir)
    )


def correction_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging corrections would restate each month's energy and renewable share."""
    return revisions.compute_merge_impact(
        read_staged(spark, data_dir), read_corrections(spark, data_dir)
    )


def incomplete_unit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw unit days with missing or extra trading periods."""
    return gaps.incomplete_days(build_raw_unit_days(read_raw(spark, data_dir)))


def unit_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a unit has no data while other units reported."""
    return gaps.silent_stretches(read_staged(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate reading quantiles per month and fuel, for setting plausibility limits."""
    return sketches.reading_quantiles(read_staged(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct units and keys per month, year and overall from stored monthly sketches."""
    sketch_table = Warehouse.scratch(spark).distinct_sketches
    sketch_table.overwrite(
        sketches.build_monthly_sketches(read_staged(spark, data_dir))
    )
    return sketches.roll_up_sketches(sketch_table.read())

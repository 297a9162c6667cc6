"""Compact staging into monthly archive partitions and export facts as wide CSV."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import month_of
from meterflow.operators.reshape import merge_vectors, pack_periods, pivot_periods
from meterflow.runtime import materialize, run_concurrently
from meterflow.schema import STAGING, UNIT_ATTRIBUTES, UNIT_DAY
from meterflow.sources.table import Table
from meterflow.sources.warehouse import Warehouse
from meterflow.sources.wide_csv import write_export

# Relative tolerance for floating-point differences caused by summation order.
_SUM_TOLERANCE = 1e-9
# Row hashes are summed so duplicates cannot cancel out. This range fits 2^41 rows without overflow.
_HASH_RANGE = 2**22
_EXPORT_KEY = (*UNIT_DAY, *UNIT_ATTRIBUTES)


class CompactionError(RuntimeError):
    """Raised when the compacted table does not match the source table."""


def control_totals(staged: DataFrame) -> DataFrame:
    """Compute counts, date range, kWh and an order-independent row checksum per month and fuel."""
    daily_totals = staged.groupBy("trading_month", "fuel_type", "trading_date").agg(
        F.count("*").alias("row_count"),
        F.sum("generation_kwh").alias("total_kwh"),
        F.sum(F.xxhash64(*STAGING.names) % _HASH_RANGE).alias("checksum"),
    )
    return daily_totals.groupBy("trading_month", "fuel_type").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").cast("int").alias("days"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("checksum").alias("checksum"),
    )


def table_totals(tables: dict[Table, DataFrame]) -> DataFrame:
    """Return a snapshot of each table's layer, asset, row_count and total_kwh."""

    def compute_totals(table: Table, df: DataFrame) -> DataFrame:
        kwh_cols = {"generation_kwh", "total_kwh"} & set(df.columns)
        total_kwh = (
            F.zeroifnull(F.sum(*kwh_cols)) if kwh_cols else F.lit(None).cast("double")
        )
        return df.agg(F.lit(table.layer), F.lit(table.name), F.count("*"), total_kwh)

    totals = reduce(DataFrame.union, map(compute_totals, tables, tables.values()))
    return materialize(totals.toDF("layer", "asset", "row_count", "total_kwh"))


def verify_same_totals(expected: DataFrame, actual: DataFrame) -> None:
    """Raise `CompactionError` unless two sets of `control_totals` match."""
    exact_cols = ("row_count", "days", "first_date", "last_date", "checksum")
    exact_match = " AND ".join(f"old.{name} <=> new.{name}" for name in exact_cols)
    kwh_match = (
        f"abs(old.total_kwh - new.total_kwh) <= {_SUM_TOLERANCE} * old.total_kwh"
    )
    joined = expected.alias("old").join(
        actual.alias("new"), ["trading_month", "fuel_type"], "full"
    )
    if mismatch := joined.filter(f"NOT ({exact_match} AND {kwh_match})").first():
        raise CompactionError(
            f"{mismatch.fuel_type} in {mismatch.trading_month} differs after rewriting"
        )


def compact_staging(warehouse: Warehouse) -> DataFrame:
    """Compact staging from daily into monthly partitions and return the verified control totals.

    The output goes to `staging_archive`. The source is retained because loads overwrite it by date.
    """
    staged = warehouse.staging.read()
    archive = warehouse.staging_archive
    source_totals, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(control_totals(staged)),
        lambda: archive.overwrite(staged),
    )
    archive_totals = materialize(control_totals(archive.read()))
    verify_same_totals(source_totals, archive_totals)
    return archive_totals.drop("checksum")


def export_facts(facts: DataFrame, path: str) -> None:
    """Export facts as monthly wide CSV, with one row per unit, date and attribute combination."""
    _export(pack_periods(facts, _EXPORT_KEY), path)


def export_fact_days(fact_days: DataFrame, path: str) -> None:
    """Like `export_facts`, but export the output of `build_fact_days` instead of a fact table."""
    _export(merge_vectors(fact_days, _EXPORT_KEY), path)


def _export(day_vectors: DataFrame, path: str) -> None:
    write_export(
        pivot_periods(day_vectors).withColumn(
            "trading_month", month_of("trading_date")
        ),
        path,
    )

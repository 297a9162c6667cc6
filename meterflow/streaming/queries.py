"""Replay a folder of input tables through each streaming job into a scratch warehouse.

All input rows are split, unmodified, into a few deliveries. For each delivery, the stream resumes
from its checkpoint, processes the available data and stops.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import loads
from meterflow.jobs.ingest import file_totals
from meterflow.operators.joins import join_null_safe
from meterflow.plans.marts import compute_control_totals
from meterflow.runtime import create_scratch_folder
from meterflow.sources.feeds import read_feed, split_by_arrival
from meterflow.sources.inputs import (
    read_catalogue,
    read_corrections,
    read_raw,
    read_staged,
)
from meterflow.sources.landing import LandingFolder
from meterflow.sources.warehouse import Warehouse
from meterflow.sources.wide_csv import has_bad_number
from meterflow.streaming import facts, raw, state
from meterflow.streaming.control import await_streams

DELIVERIES = 2


def _replay_deliveries(
    rows: DataFrame, arrival_col: str, deliveries: int
) -> Iterator[DataFrame]:
    """Append deliveries to a new feed in order, yielding its streaming DataFrame after each."""
    spark = rows.sparkSession
    feed_path = create_scratch_folder(spark, "feed")
    for delivery_df in split_by_arrival(rows, arrival_col, deliveries):
        delivery_df.write.mode("append").parquet(feed_path)
        yield read_feed(spark, feed_path, rows.schema)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Ingest files as they land; return accepted/rejected lines, readings and energy per file."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.scratch(spark)
    versions, lines = read_catalogue(spark, data_dir)
    for delivery_df in split_by_arrival(versions, "published_at", deliveries):
        landing.land(delivery_df, lines, suffix="")
        await_streams(raw.start_ingest(warehouse, landing))
    rejected_df = (
        warehouse.bad_lines.read().filter(has_bad_number()).groupBy("file_name").count()
    )
    totals_df = (
        file_totals(warehouse.raw.read())
        .join(rejected_df, "file_name", "full")
        .fillna(0)
    )
    return totals_df.selectExpr(
        "file_name",
        "raw_rows AS accepted_rows",
        "count AS rejected_rows",
        "readings",
        "total_kwh",
    )


def stream_stage_readings(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream raw rows into staging; return row count, unit count and energy per date and fuel."""
    warehouse = Warehouse.scratch(spark)
    for stream in _replay_deliveries(
        read_raw(spark, data_dir), "landed_at", deliveries
    ):
        await_streams(
            raw.start_staging(warehouse, stream),
            raw.start_undated_quarantine(warehouse, stream),
        )
    totals_df = compute_control_totals(
        warehouse.stream_staging.read(), "trading_date", "fuel_type"
    )
    return totals_df.select(
        "trading_date", "fuel_type", "row_count", "units", "total_kwh"
    )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the fact table built from a stream of late, duplicate and unvalidated readings."""
    warehouse = Warehouse.scratch(spark)
    for stream in _replay_deliveries(
        read_corrections(spark, data_dir), "received_at", deliveries
    ):
        await_streams(facts.start_fact_upsert(warehouse, stream))
    return warehouse.facts.read()


def stream_corrections_to_marts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream corrections into a preloaded warehouse and return the plant ranking.

    Each row includes the current unit count for its site and fuel type.
    """
    warehouse = Warehouse.scratch(spark)
    staged_df = read_staged(spark, data_dir)
    loads.load_facts(warehouse, staged_df)
    loads.rebuild_plants(warehouse, staged_df)
    loads.load_marts(warehouse)
    for stream in _replay_deliveries(
        read_corrections(spark, data_dir), "received_at", deliveries
    ):
        await_streams(facts.start_corrections_to_marts(warehouse, stream))

    join_keys = ["site_code", "fuel_type"]
    ranking_df = warehouse.ranking.read()
    joined_df = join_null_safe(
        ranking_df,
        warehouse.plants.read().groupBy(join_keys).count(),
        join_keys,
        "left",
    )
    return joined_df.selectExpr(
        *ranking_df.columns, "zeroifnull(count) AS current_units"
    )


def stream_renewable_ratio(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the renewable mart built from a stream of raw rows and their corrections."""
    warehouse = Warehouse.scratch(spark)
    for stream in _replay_deliveries(
        read_raw(spark, data_dir), "landed_at", deliveries
    ):
        await_streams(facts.start_renewable_ratio(warehouse, stream))
    return warehouse.renewable.read()


def stream_plant_dimension(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the plant dimension built from a stream of out-of-order raw rows."""
    warehouse = Warehouse.scratch(spark)
    for stream in _replay_deliveries(
        read_raw(spark, data_dir), "landed_at", deliveries
    ):
        await_streams(facts.start_plant_dimension(warehouse, stream))
    return warehouse.plants.read().drop("latest_period")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the daily quality report built from a stream of unvalidated readings."""
    warehouse = Warehouse.scratch(spark)
    for stream in _replay_deliveries(
        read_corrections(spark, data_dir), "received_at", deliveries
    ):
        await_streams(state.start_quality_monitor(warehouse, stream))
    return warehouse.arrival_quality.read()

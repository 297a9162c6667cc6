"""Streaming jobs that update the fact table, the plant dimension and the marts.

State is persisted in tables. Merging stored and incoming readings by precedence is idempotent and
order-independent, so replaying a batch is safe, late readings are never dropped, and nothing
accumulates in a state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterflow.dates import distinct_months
from meterflow.jobs.corrections import validate_corrections
from meterflow.jobs.loads import add_plant_sightings, load_marts, upsert_readings
from meterflow.operators.reshape import pack_periods
from meterflow.plans.facts import FUEL, compute_day_totals, build_raw_fact_days
from meterflow.plans.marts import aggregate_fuel_days, renewable_ratio
from meterflow.plans.plants import latest_raw_state, latest_state
from meterflow.plans.staging import parse_dated_days
from meterflow.runtime import run_concurrently
from meterflow.schema import DAY_VECTORS, UNIT_DAY
from meterflow.sources.table import count_rows_by_partition
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.control import foreach_batch_writer, start


def start_fact_upsert(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate streamed readings, upsert valid ones into the fact table and quarantine the rest."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        upsert_readings(warehouse, validate_corrections(warehouse, batch_df, load_id))

    return start(
        foreach_batch_writer(corrections, load_batch), warehouse, "fact_upsert", every
    )


def start_corrections_to_marts(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Like `start_fact_upsert`, but also propagate each batch to the plant dimension and marts."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df = validate_corrections(warehouse, batch_df, f"marts-{load_id}")
        dates, _ = run_concurrently(
            warehouse.spark,
            partial(upsert_readings, warehouse, valid_df),
            partial(add_plant_sightings, warehouse, latest_state(valid_df)),
        )
        load_marts(warehouse, distinct_months(dates))

    return start(
        foreach_batch_writer(corrections, load_batch),
        warehouse,
        "corrections_to_marts",
        every,
    )


def start_plant_dimension(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge streamed raw rows into the plant dimension; older dates never overwrite newer state."""

    def load_batch(batch_df: DataFrame, _: str) -> None:
        add_plant_sightings(warehouse, latest_raw_state(batch_df))

    return start(foreach_batch_writer(raw, load_batch), warehouse, "plants", every)


def start_renewable_ratio(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the renewable mart from a stream of raw rows, both originals and corrections.

    Deduplicated readings are stored as day vectors in `stream_days`, where each batch overwrites
    only its own dates. They are then deduplicated against the stored facts for the affected months,
    so corrections are never double-counted and batch-loaded data is still included. No other months
    are read.
    """
    stream_days = warehouse.stream_days

    def load_batch(batch_df: DataFrame, _: str) -> None:
        incoming_df = parse_dated_days(batch_df).select(*DAY_VECTORS.names)
        dates = count_rows_by_partition(incoming_df, "trading_date")
        candidates_df = stream_days.read_partitions(dates).union(incoming_df)
        stream_days.replace_partitions(build_raw_fact_days(candidates_df, FUEL))

        months = distinct_months(dates)
        stored_df = pack_periods(
            warehouse.facts.read_months(months), [*UNIT_DAY, *FUEL]
        )
        days_df = build_raw_fact_days(
            stream_days.read_months(months).unionByName(stored_df), FUEL
        )
        warehouse.renewable.replace_partitions(
            renewable_ratio(aggregate_fuel_days(compute_day_totals(days_df)))
        )

    return start(
        foreach_batch_writer(raw, load_batch), warehouse, "renewable_ratio", every
    )

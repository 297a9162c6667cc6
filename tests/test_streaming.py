"""Test stream restarts and batch replay. Final results are covered by the query tests."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from meterflow.jobs.ingest import ingest_new_files
from meterflow.plans.marts import renewable_ratio
from meterflow.sources.feeds import read_feed
from meterflow.streaming import facts, raw, state
from meterflow.streaming.control import await_streams, foreach_batch_writer, start
from tests.builders import (
    FEBRUARY,
    HEADER,
    JANUARY,
    csv_line,
    list_data_files,
    write_csv_file,
    make_raw_row,
    make_reading,
)
from tests.compare import collect_sorted_rows


def simulate_crash_before_commit(warehouse) -> None:
    """Delete the latest commit file to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(warehouse.root).glob("progress/*/commits")
    latest_commit = max(commits_dir.glob("[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Run a stream once per input DataFrame, then replay its last batch after a simulated crash."""

    def run(start_stream, *input_dfs):
        feed_path = str(tmp_path / "feed")
        for df in input_dfs:
            df.write.mode("append").parquet(feed_path)
            stream_df = read_feed(
                warehouse.spark, feed_path, df.schema, max_files_per_batch=3
            )
            await_streams(start_stream(warehouse, stream_df))
        simulate_crash_before_commit(warehouse)
        await_streams(start_stream(warehouse, stream_df))

    return run


def test_files_are_ingested_exactly_once(warehouse, landing):
    write_csv_file(landing.path, JANUARY, csv_line(1))
    await_streams(raw.start_ingest(warehouse, landing))
    initial_files = list_data_files(warehouse.root)
    write_csv_file(landing.path, JANUARY, csv_line(9))
    await_streams(raw.start_ingest(warehouse, landing))
    assert list_data_files(warehouse.root) == initial_files

    write_csv_file(landing.path, FEBRUARY, csv_line(2), csv_line("abc"))
    await_streams(raw.start_ingest(warehouse, landing))
    simulate_crash_before_commit(warehouse)
    await_streams(raw.start_ingest(warehouse, landing))
    assert collect_sorted_rows(warehouse.raw.read(), "file_name", "tp1") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]
    assert collect_sorted_rows(warehouse.bad_lines.read(), "line_text") == [
        (csv_line("abc"),)
    ]


def test_streaming_and_batch_ingestion_share_raw_table(warehouse, landing, frames):
    write_csv_file(landing.path, JANUARY, csv_line(1))
    ingest_new_files(warehouse, landing)
    january_files = list_data_files(warehouse.raw.path)

    landing.land(*frames.catalogue((FEBRUARY, [HEADER, *map(csv_line, range(99))])))
    await_streams(raw.start_ingest(warehouse, landing))
    assert ingest_new_files(warehouse, landing) == []
    assert warehouse.raw.read().count() == 100
    assert january_files < list_data_files(warehouse.raw.path)


def test_readings_are_staged_exactly_once_without_deduplication(
    warehouse, frames, deliver
):
    deliver(
        raw.start_staging,
        frames.raw(make_raw_row([1.0])),
        frames.raw(make_raw_row([1.0, -1.0, 2.0])),
    )
    assert collect_sorted_rows(warehouse.stream_staging.read(), "generation_kwh") == [
        (1,),
        (1,),
        (2,),
    ]
    assert warehouse.stream_staging.partitions() == ["2024-01-02"]


def test_undated_rows_are_quarantined_exactly_once(warehouse, frames, deliver):
    deliver(
        raw.start_undated_quarantine,
        frames.raw(make_raw_row()),
        frames.raw(make_raw_row(day="soon")),
    )
    assert collect_sorted_rows(
        warehouse.stream_undated_rows.read(), "trading_date"
    ) == [("soon",)]


def test_fact_upsert_keeps_max_reading_across_batches(warehouse, frames, deliver):
    first_df = frames.corrections(
        *(make_reading(5.0, period=period) for period in (1, 2, 3))
    )
    second_df = frames.corrections(
        *(make_reading(3.0 + p, period=p, fuel="Gas") for p in (0, 1, 2, 3))
    )
    deliver(facts.start_fact_upsert, first_df, second_df)
    actual = collect_sorted_rows(
        warehouse.facts.read(), "trading_period", "generation_kwh", "fuel_type"
    )
    assert actual == [(1, 5.0, "Hydro"), (2, 5.0, "Gas"), (3, 6.0, "Gas")]
    assert warehouse.rejected_corrections.read().count() == 1


def test_correction_reattributes_generation_to_new_fuel(warehouse, frames, deliver):
    original = make_raw_row([4.0, 4.0])
    revised = make_raw_row([6.0, 1.0], fuel="GAS")
    first_df = frames.raw(original, make_raw_row([10.0], "2024-01-03"))
    deliver(
        facts.start_renewable_ratio,
        first_df,
        frames.raw(make_raw_row(day=None)),
        frames.raw(revised),
    )
    assert collect_sorted_rows(warehouse.renewable.read()) == [
        ("202401", 20.0, 14.0, 70.0)
    ]


def test_late_row_extends_unit_date_range_without_changing_attributes(
    warehouse, frames, deliver
):
    late_row = make_raw_row(day="2019-01-01", fuel="COAL")
    deliver(
        facts.start_plant_dimension, frames.raw(make_raw_row()), frames.raw(late_row)
    )
    expected = ("A1", "S", "Hydro", "T", date(2019, 1, 1), date(2024, 1, 2), 1)
    assert collect_sorted_rows(warehouse.plants.read()) == [expected]


def test_quality_monitor_aggregates_batches_by_arrival_date(warehouse, frames, deliver):
    valid_df = frames.corrections(make_reading())
    invalid_df = frames.corrections(make_reading(-1.0, "2024-01-01"))
    deliver(state.start_quality_monitor, valid_df, invalid_df)
    assert collect_sorted_rows(warehouse.arrival_quality.read()) == [
        (date(2024, 2, 10), 2, 1, 0, 40, True)
    ]


def test_stream_failure_stops_other_awaited_streams(warehouse, frames, tmp_path):
    raw_df = frames.raw(make_raw_row())
    feed_path = str(tmp_path / "feed")
    raw_df.write.parquet(feed_path)
    stream_df = read_feed(warehouse.spark, feed_path, raw_df.schema)
    healthy_query = raw.start_staging(warehouse, stream_df, every="1 second")
    failing_query = start(
        foreach_batch_writer(stream_df, lambda *_: 1 / 0), warehouse, "failing", None
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        await_streams(failing_query, healthy_query)
    assert not healthy_query.isActive

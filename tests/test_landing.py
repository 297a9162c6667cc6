import os
from datetime import timedelta
from pathlib import Path

import pytest

from meterflow.runtime import default_setting
from meterflow.sources.landing import LandingFolder
from meterflow.sources.wide_csv import parse_lines
from tests.builders import (
    FEBRUARY,
    FIRST_ARRIVAL,
    HEADER,
    JANUARY,
    csv_line,
    write_csv_file,
)
from tests.compare import collect_sorted_rows


def read_landed_files(landing: LandingFolder) -> dict[str, str]:
    files = (file for file in Path(landing.path).iterdir() if file.name[0] not in "._")
    return {file.name: file.read_text("utf-8") for file in files}


def test_landing_preserves_file_name_and_lines(landing, frames):
    lines = ["\ufeff" + HEADER, "", ' "ä" ', "b", "b"]
    source_files = (
        (JANUARY, lines),
        (JANUARY, ["later"]),
        (FEBRUARY, []),
        ("notes.csv", ["x"]),
    )
    outcomes = collect_sorted_rows(landing.land(*frames.catalogue(*source_files)))
    assert [row[-1] for row in outcomes] == [
        "landed",
        "already_landed",
        "landed",
        "ignored",
    ]
    assert read_landed_files(landing) == {
        JANUARY: "\n".join(lines) + "\n",
        FEBRUARY: "",
    }
    assert collect_sorted_rows(landing.sizes()) == [
        (JANUARY, len(lines), len("".join(lines)))
    ]


def test_landed_file_is_never_overwritten(landing, frames):
    landing.land(*frames.catalogue((JANUARY, ["first"])))
    outcomes_df = landing.land(*frames.catalogue((JANUARY, ["second"])))
    assert collect_sorted_rows(outcomes_df, "outcome") == [("already_landed",)]
    assert read_landed_files(landing) == {JANUARY: "first\n"}


@pytest.mark.parametrize("count", [3, 250_001])
def test_landing_writes_single_text_file_regardless_of_size(
    spark, landing, frames, count
):
    versions_df, _ = frames.catalogue((JANUARY, []))
    numbers_df = spark.range(1, count + 1).repartition(5)
    landing.land(
        versions_df,
        numbers_df.selectExpr("0L file_id", "id line_no", "string(id) line_text"),
    )
    assert read_landed_files(landing) == {
        JANUARY: "".join(f"{i + 1}\n" for i in range(count))
    }


def test_headerless_file_lands_unchanged_and_keeps_first_line(landing, frames):
    landing.land(*frames.catalogue((JANUARY, [None, "data"])))
    assert read_landed_files(landing) == {JANUARY: "data\n"}
    assert collect_sorted_rows(landing.read_lines()) == [
        (JANUARY, FIRST_ARRIVAL, False, "data")
    ]


def test_escapes_only_unsafe_file_name_characters(landing, frames):
    escaped_by_prefix = {
        "révisé [1]+100%": "révisé [1]+100%",
        "_a:b%3A": "%5Fa%3Ab%253A",
    }
    landing.land(
        *frames.catalogue(
            *((prefix + JANUARY, [HEADER]) for prefix in escaped_by_prefix)
        )
    )
    assert set(read_landed_files(landing)) == {
        prefix + JANUARY for prefix in escaped_by_prefix.values()
    }
    names = sorted(prefix + JANUARY for prefix in escaped_by_prefix)
    assert sorted(landing.file_names()) == names
    assert collect_sorted_rows(landing.read_lines(), "file_name", "is_header") == [
        (name, True) for name in names
    ]


def test_arrival_time_uses_publish_time_and_falls_back_to_mtime(landing, frames):
    landing.land(*frames.catalogue((JANUARY, [])))
    write_csv_file(landing.path, FEBRUARY)
    modified_at = FIRST_ARRIVAL + timedelta(30)
    os.utime(Path(landing.path, FEBRUARY), (0, modified_at.timestamp()))
    expected = [(JANUARY, FIRST_ARRIVAL), (FEBRUARY, modified_at)]
    assert collect_sorted_rows(landing.arrival_times(landing.file_names())) == expected


def test_many_small_files_are_read_in_one_scan_without_a_shuffle(landing, capsys):
    for i in range(40):
        write_csv_file(landing.path, f"{i}{JANUARY}", csv_line(1))
    parsed_df = parse_lines(landing.read_lines())
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(parsed_df, "first_bad_period") == [(None,)] * 40


def test_only_first_line_is_header_across_input_splits(spark, landing):
    write_csv_file(landing.path, JANUARY, *[HEADER] * 99)
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        counts = collect_sorted_rows(landing.read_lines().groupBy("is_header").count())
    assert counts == [(False, 99), (True, 1)]


@pytest.mark.parametrize(
    "name", ["202401_Other.csv", JANUARY.lower(), f"{JANUARY}.tmp"]
)
def test_unrelated_files_are_not_read(landing, name):
    write_csv_file(landing.path, name, csv_line(1))
    assert landing.file_names() == []
    assert landing.read_lines().isEmpty()


def test_reads_manually_added_file_with_glob_characters_in_name(landing):
    name = f"[copy] {{2}} {JANUARY}"
    write_csv_file(landing.path, name)
    assert collect_sorted_rows(landing.read_lines().drop("landed_at")) == [
        (name, True, HEADER)
    ]

from pathlib import Path

import pytest

from meterflow.jobs import ingest
from meterflow.sources.landing import LandingFolder
from tests.builders import (
    FEBRUARY,
    HEADER,
    JANUARY,
    MARCH,
    csv_line,
    list_data_files,
    write_csv_file,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_short_long_and_quoted_lines_are_parsed_by_position(warehouse, landing):
    short_line = csv_line(1)
    quoted_line = csv_line('"3"', " 4e1\xa0", unit='" a,""b"""')
    write_csv_file(
        landing.path,
        JANUARY,
        short_line,
        "",
        csv_line(*[2] * 50, "surplus", 9),
        quoted_line,
    )
    ingest.rebuild_raw(warehouse, landing, strict=True)
    assert collect_sorted_rows(
        warehouse.raw.read(), "tp1", "tp2", "tp50", "gen_code"
    ) == [
        (1.0, None, None, "A1"),
        (2.0, 2.0, 2.0, "A1"),
        (3.0, 40.0, None, ' a,"b"'),
    ]
    assert warehouse.bad_lines.read().isEmpty()


def test_malformed_numbers_are_quarantined_instead_of_parsed_as_null(
    warehouse, landing
):
    # The malformed fields are synthetic test data.
    bad_number_lines = [
        csv_line(1, text, "x")
        for text in ("abc", "1d", "Infinity", '"1,5"', "-", "1 2")
    ]
    bad_date_line = csv_line(7, day="02/01/2024")
    write_csv_file(landing.path, JANUARY, *bad_number_lines, HEADER, bad_date_line)
    ingest.rebuild_raw(warehouse, landing)

    expected = [(line, "bad_number", 2) for line in bad_number_lines]
    expected += [(HEADER, "bad_number", 1), (bad_date_line, "bad_date", None)]
    assert_same_rows(
        collect_sorted_rows(warehouse.bad_lines.read().drop("file_name")), expected
    )
    assert collect_sorted_rows(warehouse.raw.read(), "tp1") == [(7.0,)]


def test_strict_mode_fails_before_anything_is_written(warehouse, landing):
    write_csv_file(landing.path, JANUARY, csv_line(1), csv_line(1, "abc"))
    with pytest.raises(ingest.BadNumberError, match=f"{JANUARY}: period 2"):
        ingest.rebuild_raw(warehouse, landing, strict=True)
    assert not Path(warehouse.root).exists()


def test_each_file_is_ingested_once(warehouse, landing):
    write_csv_file(landing.path, JANUARY, csv_line(1))
    assert ingest.ingest_new_files(warehouse, landing) == [JANUARY]
    assert ingest.ingest_new_files(warehouse, landing) == []

    write_csv_file(landing.path, JANUARY, csv_line(5))
    write_csv_file(landing.path, FEBRUARY, csv_line(2))
    assert ingest.ingest_new_files(warehouse, landing) == [FEBRUARY]
    assert collect_sorted_rows(warehouse.raw.read(), "file_name", "tp1") == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]


def test_file_without_valid_rows_is_ingested_once(warehouse, landing):
    write_csv_file(landing.path, JANUARY)
    write_csv_file(landing.path, FEBRUARY, csv_line("abc"))
    assert ingest.ingest_new_files(warehouse, landing) == [JANUARY, FEBRUARY]
    assert ingest.ingest_new_files(warehouse, landing) == []


def test_republished_file_overwrites_rows_even_with_lower_or_no_readings(
    warehouse, landing, tmp_path
):
    for name in JANUARY, FEBRUARY, MARCH:
        write_csv_file(landing.path, name, csv_line(9), csv_line("abc"))
    ingest.ingest_new_files(warehouse, landing)
    files_before = list_data_files(warehouse.raw.path, f"*{MARCH}/*/*")

    republished = LandingFolder(warehouse.spark, str(tmp_path / "republished"))
    write_csv_file(republished.path, JANUARY, csv_line(1))
    write_csv_file(republished.path, FEBRUARY)
    ingest.reload_files(warehouse, republished, republished.file_names())

    assert collect_sorted_rows(warehouse.raw.read(), "file_name", "tp1") == [
        (JANUARY, 1),
        (MARCH, 9),
    ]
    assert collect_sorted_rows(warehouse.bad_lines.read(), "file_name") == [(MARCH,)]
    assert list_data_files(warehouse.raw.path, f"*{MARCH}/*/*") == files_before

"""Small input tables with every kind of data quality issue, at far higher rates than real data.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from meterflow.functions.fuel import FUEL_TYPES
from meterflow.schema import PERIOD_COLUMNS, WIDE_COLUMNS
from meterflow.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    FEBRUARY,
    FIRST_ARRIVAL,
    HEADER,
    JANUARY,
    MARCH,
    make_arrow_table,
    make_catalogue_rows,
    csv_line,
    make_day_readings,
    make_raw_row,
)

# Each date starts a three-day span covering a DST change, leap day, or month or year boundary.
_STAGED_START_DATES = (
    "2021-12-31",
    "2022-04-02",
    "2022-09-24",
    "2023-06-30",
    "2024-02-28",
)
_RAW_START_DATES = (
    "2024-02-29",
    "2024-04-06",
    "2024-12-30",
    "2025-09-27",
    "2026-02-27",
)

# Unit, site, connection point and fuel.
_FLEET = (
    ("A1", "S1", "P1", "Hydro"),
    ("a1", "S1", "P2", "Wind"),
    (" A1", "S2", "P2", "Gas"),
    ('Ä, "1"', "P1", None, "Coal"),
    ("POOL", "S3", "P3", "Hydro"),
    ("POOL", "S3", "P4", "Hydro"),
    ("", None, "P5", "Wood"),
    (None, "S4", "P1", "Solar"),
)
_EDGE_CASE_CODES = {
    "site_code": (None, "", "S1 ", "\U0001f50c", "\uff33"),
    "nwk_code": (None, "M"),
    "tech_code": (None, "", "a long note, " * 200),
}
_EDGE_CASE_STAGED = {
    **_EDGE_CASE_CODES,
    "fuel_type": FUEL_TYPES,
    "generation_kwh": (0.0, 5.0, 9e6),
}
_EDGE_CASE_CORRECTIONS = {
    **_EDGE_CASE_CODES,
    "gen_code": (None, "NEW"),
    "trading_date": (None, date(2020, 5, 5)),
    "trading_period": (None, 0, 50, 51),
    "generation_kwh": (None, nan, -1.0, 5.0, 2e4, 3e4),
    "fuel_type": (None, "hydro", "Gas ", "Battery", "Unknown"),
    "trading_month": (None, "190001"),
}
_EDGE_CASE_RAW = {
    **_EDGE_CASE_CODES,
    "fuel_code": (None, "", "\tgeo\u00a0", " ele", "Géo", "bio gas", "\u3000SOL"),
    "trading_date": (
        None,
        "2024-02-30",
        "2024-3-1",
        "\u00a02024-03-01\t",
        "2017-12-31",
    ),
    **dict.fromkeys(PERIOD_COLUMNS[::7], (None, nan, inf, -inf, -2.5)),
}
_EDGE_CASE_LINES = (
    "",
    "   ",
    ",,,",
    "# remark",
    HEADER,
    csv_line(),
    csv_line(*[1] * 50, "surplus", '"more, text"'),
    csv_line('"1.5"', " 2 ", "\u00a03", "+.5e1", "6.", "NaN", "1e999", " "),
    csv_line(1, "abc", "n/a"),
    csv_line(1, 2, '"1,5"'),
    csv_line("Infinity"),
    csv_line("nan"),
    csv_line("1d"),
    csv_line("0x10"),
    csv_line("1.2.3", day="never"),
    csv_line(1, day="02/01/2024"),
)


def write_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, in random order."""
    rng = Random(seed)
    staged = [
        row
        for day, values, unit, fuel, codes in _generate_unit_days(
            rng, _STAGED_START_DATES
        )
        for row in make_day_readings(values, day, unit=unit, fuel=fuel, **codes)
    ]
    corrections = [
        row | {"received_at": FIRST_ARRIVAL + timedelta(hours=rng.randrange(2000))}
        for row in rng.sample(staged, 400)
    ]
    raw = _inject_dirty_data(rng, list(_generate_raw_rows(rng)), _EDGE_CASE_RAW, 0.15)
    # Add a month, a staged date and a unit that appear in the raw data with no valid readings.
    raw += [
        make_raw_row([nan, -1.0], day, "EMPTY") for day in ("2025-06-15", "2024-02-28")
    ]

    def sample_lines() -> list[str]:
        return [*map(_to_csv_line, rng.sample(raw, 40)), *_EDGE_CASE_LINES]

    file_tables = make_catalogue_rows(
        (JANUARY, ["\ufeff" + HEADER.lower(), *sample_lines()]),
        (
            FEBRUARY,
            [HEADER.replace("TP1,TP2,", '"TP2", TP1 ,') + ',"a,b"', *sample_lines()],
        ),
        (MARCH, ["", *sample_lines()]),
        (FEBRUARY, [HEADER, *sample_lines()]),
        (MARCH, [HEADER]),
        ("202403_rev1_Generation_MD.csv", [None, *sample_lines()]),
        ("_ä [1]:{x}*%41+_Generation_MD.csv", [HEADER, *sample_lines()]),
        ("202404_generation_md.csv", [HEADER, *sample_lines()]),
        (f"{JANUARY}.tmp", [HEADER, *sample_lines()]),
        ("202405_Generation_MD.csv", [HEADER[:-10]]),
        ("202406_Generation_MD.csv", []),
    )
    return {
        "staged_readings": _inject_dirty_data(rng, staged, _EDGE_CASE_STAGED, 0.01),
        "reading_corrections": _inject_dirty_data(
            rng, corrections, _EDGE_CASE_CORRECTIONS, 0.1
        ),
        "generation_raw": raw,
        **file_tables,
    }


def _generate_unit_days(rng: Random, start_dates: Iterable[str]) -> Iterator[tuple]:
    days = [
        date.fromisoformat(start) + timedelta(n)
        for start in start_dates
        for n in range(3)
    ]
    for day in days:
        for unit, site, poc_code, fuel in rng.sample(_FLEET, len(_FLEET) - 1):
            constant_kwh = rng.choice([0.0, 5.0, None, None])
            periods = range(rng.choice([46, 48, 48, 48, 50]))
            values = [
                round(rng.uniform(0, 1e4), 2) if constant_kwh is None else constant_kwh
                for _ in periods
            ]
            yield day, values, unit, fuel, {"site_code": site, "poc_code": poc_code}


def _generate_raw_rows(rng: Random) -> Iterator[dict]:
    for name, start_dates in (
        (MARCH, _RAW_START_DATES),
        ("202403_rev1_Generation_MD.csv", _RAW_START_DATES[:2]),
    ):
        for day, values, unit, fuel, codes in _generate_unit_days(rng, start_dates):
            landed_at = FIRST_ARRIVAL + timedelta(rng.choice([20, 51, 400]))
            yield make_raw_row(
                values, str(day), unit, fuel, file_name=name, landed_at=landed_at
            ) | codes


def _inject_dirty_data(
    rng: Random, rows: list[dict], edge_cases: dict, rate: float
) -> list[dict]:
    """Duplicate 20% of the rows, then inject `edge_cases` with probability `rate` per cell."""
    dirty_rows = [
        row
        | {
            column: rng.choice(values)
            for column, values in edge_cases.items()
            if rng.random() < rate
        }
        for row in rows + rng.sample(rows, len(rows) // 5)
    ]
    rng.shuffle(dirty_rows)
    return dirty_rows


def _to_csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(column) for column in WIDE_COLUMNS
    )
    return buffer.getvalue().replace("nan", "NaN").replace("inf", "1e999")

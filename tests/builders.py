"""Test data builders for each layer, with defaults so tests specify only the relevant fields."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.schema import PERIOD_COLUMNS, WIDE_COLUMNS
from meterflow.sources.inputs import INPUT_SCHEMAS

HEADER = ",".join(WIDE_COLUMNS).upper()
JANUARY, FEBRUARY, MARCH = (f"20240{month}_Generation_MD.csv" for month in (1, 2, 3))
FIRST_ARRIVAL = datetime(2024, 2, 10, tzinfo=UTC)

_DEFAULT_CODES = {"site_code": "S", "poc_code": "P", "nwk_code": "N", "tech_code": "T"}


def make_reading(
    kwh: float | None = 1.0,
    day: str | date = "2024-01-02",
    period: int | None = 1,
    unit: str | None = "A1",
    fuel: str | None = "Hydro",
    **overrides: object,
) -> dict:
    """Build a staged reading or correction row."""
    day = date.fromisoformat(str(day))
    return {
        **_DEFAULT_CODES,
        "batch_id": 1,
        "received_at": FIRST_ARRIVAL,
        "gen_code": unit,
        "trading_date": day,
        "trading_period": period,
        "generation_kwh": kwh,
        "fuel_type": fuel,
        "trading_month": f"{day:%Y%m}",
        **overrides,
    }


def make_day_readings(
    values: Iterable[float | None], day: str | date = "2024-01-02", **overrides
) -> list[dict]:
    """Build staged readings for one unit and date, starting at period 1; None skips a period."""
    periods = enumerate(values, 1)
    return [
        make_reading(kwh, day, period, **overrides)
        for period, kwh in periods
        if kwh is not None
    ]


def make_raw_row(
    cells: Sequence[float | None] = (1.0,),
    day: str | None = "2024-01-02",
    unit: str | None = "A1",
    fuel: str | None = "HYD",
    **overrides: object,
) -> dict:
    """Build a typed wide row with `cells` as its first periods and the rest null."""
    return {
        **_DEFAULT_CODES,
        "gen_code": unit,
        "fuel_code": fuel,
        "trading_date": day,
        "file_name": JANUARY,
        "landed_at": FIRST_ARRIVAL,
        **dict(zip(PERIOD_COLUMNS, cells)),
        **overrides,
    }


def csv_line(
    *cells: object, day: str = "2024-01-02", unit: str = "A1", fuel: str = "HYD"
) -> str:
    """Build a CSV data line that ends after the period values in `cells`."""
    return ",".join(["S", "P", "N", unit, fuel, "T", day, *map(str, cells)])


def make_catalogue_rows(*files: tuple[str, Sequence[str]]) -> dict[str, list[dict]]:
    """Build catalogue rows for (name, lines) file versions, published a day apart in order."""
    return {
        "source_files": [
            {
                "file_id": index,
                "file_name": name,
                "published_at": FIRST_ARRIVAL + timedelta(index),
            }
            for index, (name, _) in enumerate(files)
        ],
        "file_lines": [
            {"file_id": index, "line_no": line_no, "line_text": text}
            for index, (_, lines) in enumerate(files)
            for line_no, text in reversed(list(enumerate(lines, 1)))
            if text is not None
        ],
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of input table `name`."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def write_csv_file(folder: str | Path, name: str, *lines: str) -> None:
    """Write a CSV file with a header to `folder`, simulating a download."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, name).write_text(
        "".join(f"{line}\r\n" for line in (HEADER, *lines)), "utf-8"
    )


def list_data_files(path: str, pattern: str = "**/*.parquet") -> set[Path]:
    """List a table's data files. Writes generate new file names, so equal sets mean no change."""
    return set(Path(path).glob(pattern))


@dataclass(frozen=True)
class DataFrameFactory:
    """Creates DataFrames from the test rows built in this module."""

    spark: SparkSession

    def staged(self, *rows: dict) -> DataFrame:
        return self._frame("staged_readings", rows)

    def corrections(self, *rows: dict) -> DataFrame:
        return self._frame("reading_corrections", rows)

    def raw(self, *rows: dict) -> DataFrame:
        return self._frame("generation_raw", rows)

    def catalogue(self, *files: tuple[str, Sequence[str]]) -> list[DataFrame]:
        return [
            self._frame(name, rows)
            for name, rows in make_catalogue_rows(*files).items()
        ]

    def _frame(self, name: str, rows: Iterable[dict]) -> DataFrame:
        return self.spark.createDataFrame(
            make_arrow_table(name, rows), INPUT_SCHEMAS[name]
        )

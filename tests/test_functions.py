from datetime import UTC, date, datetime, time, timedelta
from math import inf, nan
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from meterflow.dates import HISTORY, DateWindow
from meterflow.functions import calendar
from meterflow.functions.energy import is_valid_reading, percent
from meterflow.functions.fuel import fuel_type
from meterflow.functions.text import parse_date, surrogate_key
from tests.builders import make_reading
from tests.compare import collect_sorted_rows


@pytest.fixture
def apply(spark):
    def evaluate(function, *values):
        return list(
            spark.range(1).select(*(function(F.lit(value)) for value in values)).first()
        )

    return evaluate


def test_fuel_code_mapping_ignores_case_and_padding(apply):
    codes = " hyd ", "Geo", "\tGAS\xa0", "ELE", "\u3000sol"
    assert apply(fuel_type, *codes) == [
        "Hydro",
        "Geothermal",
        "Gas",
        "Battery",
        "Solar",
    ]


def test_unrecognized_fuel_codes_map_to_unknown(apply):
    assert set(apply(fuel_type, "xyz", "", None, "G AS", "Battery")) == {"Unknown"}


def test_parse_date_accepts_only_valid_iso_dates(apply):
    assert set(apply(parse_date, "2024-02-29", "\t2024-02-29\xa0")) == {
        date(2024, 2, 29)
    }
    invalid_dates = (
        "2023-02-29",
        "2024-1-2",
        "2024",
        "02/01/2024",
        "2024-01-02 10:00",
        "",
        None,
    )
    assert set(apply(parse_date, *invalid_dates)) == {None}


def test_valid_reading_is_finite_and_non_negative(apply):
    assert all(apply(is_valid_reading, 0.0, -0.0, 1e300))
    assert not any(apply(is_valid_reading, -0.01, nan, inf, -inf))


def test_percent_is_null_for_zero_denominator(apply):
    assert apply(lambda total: percent(F.lit(1.0), total), 4.0, 0.0) == [25.0, None]


def test_surrogate_keys_are_deterministic_and_delimit_columns(frames):
    keys = [(3, "A1"), (1, "2A"), (12, "A"), (1, None)]
    staged_df = frames.staged(*(make_reading(1.0, "2018-01-02", *key) for key in keys))
    key_col = surrogate_key("trading_date", "trading_period", "gen_code")
    known_key, first_key, second_key, null_unit_key = (
        row[0] for row in staged_df.select(key_col).collect()
    )
    assert known_key == "3147bdd3c9f4e80dcc927cef233ef675"
    assert first_key != second_key
    assert null_unit_key is None


def test_seasons_change_in_december_and_march(apply):
    boundary_dates = (
        date(2023, 11, 30),
        date(2023, 12, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
    )
    assert apply(calendar.season, *boundary_dates) == [
        "Spring",
        "Summer",
        "Summer",
        "Autumn",
    ]
    northern_seasons = apply(lambda day: calendar.season(day, "north"), *boundary_dates)
    assert northern_seasons == ["Autumn", "Winter", "Winter", "Spring"]


def test_period_calendar_matches_time_zone_database(frames):
    def get_day_start_utc(day: date) -> datetime:
        return datetime.combine(
            day, time(), ZoneInfo(calendar.MARKET_TIME_ZONE)
        ).astimezone(UTC)

    calendar_df = frames.staged(
        *(make_reading(day=day, period=11) for day in HISTORY.dates())
    ).select(
        "trading_date",
        calendar.periods_in_day(),
        calendar.period_start(),
        calendar.period_index(),
    )
    rows = collect_sorted_rows(calendar_df)
    half_hour = timedelta(minutes=30)
    *_, first_start, first_index = rows[0]
    for day, num_periods, start, index in rows:
        assert num_periods * half_hour == get_day_start_utc(
            day + timedelta(1)
        ) - get_day_start_utc(day)
        assert start == get_day_start_utc(day) + 10 * half_hour
        assert (index - first_index) * half_hour == start - first_start


@pytest.mark.parametrize(
    "run_date, first, last",
    [
        (date(2024, 3, 31), date(2024, 2, 1), date(2024, 2, 29)),
        (date(2025, 1, 1), date(2024, 12, 1), date(2024, 12, 31)),
    ],
)
def test_month_before_returns_full_calendar_month(run_date, first, last):
    assert DateWindow.month_before(run_date) == DateWindow(first, last)


def test_window_lists_all_overlapping_months_and_years():
    window = DateWindow(date(2023, 12, 31), date(2024, 2, 1))
    assert window.months() == ["202312", "202401", "202402"]
    assert [day for year in window.years() for day in year.dates()] == window.dates()


def test_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateWindow(date(2024, 1, 2), date(2024, 1, 1))

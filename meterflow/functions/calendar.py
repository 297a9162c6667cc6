"""Trading calendar expressions: months, seasons and DST-aware half-hour periods.

All results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schema import NORMAL_PERIODS

MARKET_TIME_ZONE = "Pacific/Auckland"
PERIOD_SECONDS = 1800
DAY_SECONDS = 86_400
CLOCK_CHANGE_PERIODS = 2

# Seasons ordered by start month: December, March, June, September.
SEASONS = {
    "south": ("Summer", "Autumn", "Winter", "Spring"),
    "north": ("Winter", "Spring", "Summer", "Autumn"),
}


def month_of(day: Column | str) -> Column:
    """Format a date as a yyyyMM string."""
    return F.date_format(day, "yyyyMM")


def month_start(month: Column | str) -> Column:
    """Return the first date of a yyyyMM month."""
    year = F.substring(month, 1, 4)
    month_number = F.substring(month, 5, 2)
    return F.make_date(year.cast("int"), month_number.cast("int"), F.lit(1))


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def season(day: Column | str, hemisphere: str = "south") -> Column:
    """Return the season of a date in the given hemisphere."""
    return F.get(
        F.lit(list(SEASONS[hemisphere])), F.floor(F.month(day) % 12 / 3).cast("int")
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def _sunday_after(day: Column, month: int, day_of_month: int) -> Column:
    return F.next_day(
        F.make_date(F.year(day), F.lit(month), F.lit(day_of_month)), "Sun"
    )


def _dst_end_date(day: Column) -> Column:
    """Return the DST end date (first Sunday in April) for the year of `day`."""
    return _sunday_after(day, 3, 31)


def _dst_start_date(day: Column) -> Column:
    """Return the DST start date (last Sunday in September) for the year of `day`."""
    return _sunday_after(day, 9, 23)


def periods_in_day(day: str = "trading_date") -> Column:
    """Return the number of periods in a local date: 48, or 50 when DST ends and 46 when it starts."""
    date = F.col(day)
    return (
        F.when(date == _dst_end_date(date), NORMAL_PERIODS + CLOCK_CHANGE_PERIODS)
        .when(date == _dst_start_date(date), NORMAL_PERIODS - CLOCK_CHANGE_PERIODS)
        .otherwise(NORMAL_PERIODS)
    )


def period_index(day: str = "trading_date", period: str = "trading_period") -> Column:
    """Return a half-hour index that stays contiguous across midnight and DST transitions.

    Assumes the period number is within the valid range for its date.
    """
    date = F.col(day)
    is_standard_time = (date > _dst_end_date(date)) & (date <= _dst_start_date(date))
    period_offset = F.when(is_standard_time, CLOCK_CHANGE_PERIODS).otherwise(0)
    return (
        F.unix_date(date).cast("long") * NORMAL_PERIODS + period_offset + F.col(period)
    )


def period_start(day: str = "trading_date", period: str = "trading_period") -> Column:
    """Return a period's start timestamp: local midnight plus the elapsed half hours."""
    zero = F.lit(0)
    midnight = F.make_timestamp(
        F.year(day), F.month(day), F.day(day), zero, zero, zero, F.lit(MARKET_TIME_ZONE)
    )
    return F.timestamp_seconds(
        F.unix_seconds(midnight) + (F.col(period) - 1) * PERIOD_SECONDS
    )

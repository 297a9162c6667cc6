"""Date windows that define the range a job processes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of trading dates from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"window ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    @classmethod
    def month_before(cls, run_date: date) -> DateWindow:
        """Return the previous calendar month relative to `run_date`."""
        month_end = run_date.replace(day=1) - ONE_DAY
        return cls(month_end.replace(day=1), month_end)

    def contains(self, column: str = "trading_date") -> Column:
        """Return a predicate that is true when the date column falls within the window."""
        return F.col(column).between(self.start, self.end)

    def dates(self) -> list[date]:
        """Return every date in the window."""
        return [
            self.start + ONE_DAY * offset
            for offset in range((self.end - self.start).days + 1)
        ]

    def months(self) -> list[str]:
        """Return every month that overlaps the window, as yyyyMM."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            f"{index // 12:04d}{index % 12 + 1:02d}" for index in range(first, last + 1)
        ]

    def years(self) -> list[DateWindow]:
        """Split the window at calendar year boundaries."""
        return [
            DateWindow(
                max(self.start, date(year, 1, 1)), min(self.end, date(year, 12, 31))
            )
            for year in range(self.start.year, self.end.year + 1)
        ]


# Date range of a full backfill.
HISTORY = DateWindow(date(2018, 1, 1), date(2026, 2, 28))


def date_prefix(month: str) -> str:
    """Convert a yyyyMM month to the `yyyy-MM-` prefix shared by its dates."""
    return f"{month[:4]}-{month[4:]}-"


def distinct_months(dates: Iterable[str]) -> list[str]:
    """Return the sorted, distinct yyyyMM months of the given yyyy-MM-dd dates."""
    return sorted({day[:4] + day[5:7] for day in dates})


def trading_date_in(dates: Iterable[str]) -> Column:
    """Build an IN predicate on trading_date that scales to thousands of yyyy-MM-dd dates."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"trading_date IN ({literals})") if literals else F.lit(False)

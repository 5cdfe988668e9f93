"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    element_at,
    expr,
    lit,
    month,
    trunc,
    weekday,
    year,
)

# English day and month names. The date dimension right-pads them with spaces to NAME_WIDTH.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
NAME_WIDTH = 9


@dataclass(frozen=True)
class DateRange:
    """A contiguous date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def years(cls, first_year: int, last_year: int) -> DateRange:
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def whole_years(self) -> DateRange:
        return DateRange.years(self.first.year, self.last.year)

    def spanning(self, other: DateRange) -> DateRange:
        """Return the smallest range that covers both this range and ``other``."""
        return DateRange(min(self.first, other.first), max(self.last, other.last))

    def start(self) -> Column:
        return date_literal(self.first)

    def end(self) -> Column:
        """Return the exclusive end date, i.e. the check-out date of a stay covering the range."""
        return date_add(date_literal(self.last), 1)


def date_literal(day: date) -> Column:
    """Return a date literal that is exact for any year from 1 to 9999."""
    return expr(f"DATE '{day.isoformat()}'")


def before_day(timestamp_col: str, day: date) -> Column:
    """Check whether ``timestamp_col`` is before the start of ``day``."""
    return expr(f"{timestamp_col} < TIMESTAMP_NTZ '{day.isoformat()}'")


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(end_col: Column | str, start_col: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def day_name(date_col: Column | str) -> Column:
    return _padded_name(DAY_NAMES, iso_weekday(date_col))


def month_name(date_col: Column | str) -> Column:
    return _padded_name(MONTH_NAMES, month(date_col))


def _padded_name(names: tuple[str, ...], position: Column) -> Column:
    return element_at(lit([name.ljust(NAME_WIDTH) for name in names]), position)

"""Calendar arithmetic on UTC wall-clock times (``timestamp_ntz``).

All functions are independent of the session time zone. Periods are half-open and weeks start on Monday.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    datediff,
    expr,
    month,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    window,
    year,
)

from tallyard.functions.columns import ColumnOrName, as_column

Grain = Literal["day", "week", "month"]

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)


def as_datetime(value: date) -> datetime:
    """Convert a date to a datetime at the start of that day, returning datetimes unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, end)``. Dates are converted to midnight at the start of the day."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_datetime(self.start))
        object.__setattr__(self, "end", as_datetime(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before it starts at {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse an ISO 8601 interval of the form ``start/end``."""
        start, end = text.split("/")
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @classmethod
    def days_before(cls, end: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days ending at ``end`` (exclusive)."""
        return cls(end - num_days * DAY, end)

    @classmethod
    def days_from(cls, start: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days beginning at ``start`` (inclusive)."""
        return cls(start, start + num_days * DAY)

    @classmethod
    def runs_of(cls, dates: Iterable[date]) -> list[Period]:
        """Merge consecutive dates into contiguous periods, returned in chronological order."""
        dates = set(dates)
        first_days = sorted(day for day in dates if day - DAY not in dates)
        last_days = sorted(day for day in dates if day + DAY not in dates)
        return [
            cls(first, last + DAY)
            for first, last in zip(first_days, last_days, strict=True)
        ]

    @property
    def first_day(self) -> date:
        """The first date in the period."""
        return self.start.date()

    @property
    def last_day(self) -> date:
        """The last date in the period (inclusive)."""
        return (self.end - MICROSECOND).date()

    def days(self) -> list[date]:
        """Return all dates that overlap the period."""
        return [
            self.first_day + offset * DAY
            for offset in range((self.last_day - self.first_day).days + 1)
        ]

    def whole_days(self) -> Period:
        """Return the period expanded to day boundaries, for jobs that overwrite whole days."""
        return Period(self.first_day, self.last_day + DAY)

    def with_history(self, lookback: timedelta) -> Period:
        """Return the period with its start moved back by ``lookback``."""
        return Period(self.start - lookback, self.end)

    def contains(self, ts: ColumnOrName) -> Column:
        """Check whether a timestamp is in the period. The column is compared directly to allow predicate pushdown."""
        return in_time_range(ts, time_literal(self.start), time_literal(self.end))

    def touches(self, day: ColumnOrName) -> Column:
        """Check whether a date overlaps the period."""
        return as_column(day).between(self.first_day, self.last_day)


def time_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(value).isoformat(' ')}'")


def interval(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return expr(f"INTERVAL {format_duration(duration)}")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def in_time_range(ts: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Check whether ``start <= ts < end``."""
    return (as_column(ts) >= as_column(start)) & (as_column(ts) < as_column(end))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function(
        "div", as_column(end) - as_column(start), interval(MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def day_of(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def period_start(ts: ColumnOrName, grain: Grain) -> Column:
    """Truncate ``ts`` to the start date of its calendar day, week or month."""
    return day_of(ts) if _validate_grain(grain) == "day" else trunc(day_of(ts), grain)


def add_periods(start: ColumnOrName, num_periods: Column, grain: Grain) -> Column:
    """Add ``num_periods`` days, weeks or months to the ``start`` date."""
    if _validate_grain(grain) == "month":
        return add_months(start, num_periods)
    return date_add(start, num_periods * 7 if grain == "week" else num_periods)


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: Grain) -> Column:
    """Count the calendar periods between two period start dates."""
    if _validate_grain(grain) == "month":
        return (year(end) - year(start)) * 12 + month(end) - month(start)
    num_days = datediff(end, start)
    return (num_days / 7).cast("int") if grain == "week" else num_days


def bucket_start(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``ts``."""
    return window(ts, format_duration(width))["start"]


def floor_time(value: date, width: timedelta) -> datetime:
    """Round a Python date or datetime down to its window start, matching :func:`bucket_start`."""
    return EPOCH + (as_datetime(value) - EPOCH) // width * width


def format_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``. Avoids ``date_format``, which converts via the session time zone."""
    return substring_index(as_column(ts).cast("string"), ":", 2)


def to_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return timestamp_micros(micros_between(time_literal(EPOCH), ts))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return time_literal(EPOCH) + interval(MICROSECOND) * unix_micros(instant)


def _validate_grain(grain: str) -> str:
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")
    return grain

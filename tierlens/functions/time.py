"""Date ranges and time buckets.

A report range ``[start, end]`` of two dates keeps timestamps with
``start 00:00 <= t <= end 00:00``: the end day counts only at its first
instant. ``whole_end_day=True`` widens the upper bound to ``t < end + 1 day``.
Bounds are date literals cast to ``timestamp_ntz`` so that Catalyst folds
them and pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range with the reports' midnight semantics."""

    start: dt.date
    end: dt.date
    whole_end_day: bool = False

    @classmethod
    def of(cls, start, end, whole_end_day: bool = False) -> "DateRange":
        s, e = as_date(start), as_date(end)
        if e < s:
            raise ValueError(f"range end {e} lies before its start {s}")
        return cls(s, e, whole_end_day)

    def lower(self) -> Column:
        return F.lit(self.start).cast("timestamp_ntz")

    def upper(self) -> Column:
        if self.whole_end_day:
            return F.lit(self.end + dt.timedelta(days=1)).cast("timestamp_ntz")
        return F.lit(self.end).cast("timestamp_ntz")

    def contains(self, ts: Column | str) -> Column:
        """True when ``ts`` lies in the range; null timestamps never do."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        if self.whole_end_day:
            return (ts >= self.lower()) & (ts < self.upper())
        return (ts >= self.lower()) & (ts <= self.upper())


def day_bucket(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def midnight(day: Column | str) -> Column:
    """A date as the ``timestamp_ntz`` of its first instant."""
    day = F.col(day) if isinstance(day, str) else day
    return day.cast("timestamp_ntz")


@dataclass(frozen=True)
class AllTime:
    """The unbounded range: every non-null timestamp is in it."""

    def contains(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return ts.isNotNull()


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock datetime, independent of time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

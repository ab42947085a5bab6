"""Date ranges and ``timestamp_ntz`` arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_date_argument

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def starting(cls, first: date, num_days: int) -> DateRange:
        """Create a range of ``num_days`` days starting on ``first``."""
        return cls(first, first + timedelta(days=num_days - 1))

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> DateRange | None:
        """Return the range from a column's min to max date, or None if it has no valid dates."""
        valid_df = df.filter(cls(date.min, date.max).holds(column))
        first, last = valid_df.agg(F.min(column), F.max(column)).first()
        return None if first is None else cls(first, last)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range in ``FIRST..LAST`` format."""
        first, last = text.split("..")
        return cls(parse_date_argument(first), parse_date_argument(last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def ranges(self) -> tuple[DateRange, ...]:
        return (self,)

    @property
    def num_days(self) -> int:
        return (self.last - self.first).days + 1

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return the range extended by the given days at each end, clamped to supported dates."""
        first = max(self.first.toordinal() - before, date.min.toordinal())
        last = min(self.last.toordinal() + after, date.max.toordinal())
        return DateRange(date.fromordinal(first), date.fromordinal(last))

    def shifted(self, days: int) -> DateRange:
        """Return the range shifted forward by ``days``, or backward if negative."""
        return self.widened(before=-days, after=days)

    def holds(self, column: str) -> Column:
        """Build a filter for dates in this range that supports predicate pushdown."""
        return F.col(column).between(date_literal(self.first), date_literal(self.last))

    def each_day(self) -> Column:
        """Explode the range into one row per day."""
        return F.explode(F.sequence(date_literal(self.first), date_literal(self.last)))


@dataclass(frozen=True)
class DaySet:
    """A set of dates stored as sorted, non-overlapping, non-adjacent ranges."""

    ranges: tuple[DateRange, ...]

    @classmethod
    def of(cls, ranges: Iterable[DateRange]) -> DaySet:
        """Create the union of the ranges, merging any that overlap or are adjacent."""
        merged: list[DateRange] = []
        for date_range in sorted(ranges, key=lambda date_range: date_range.first):
            if merged and (date_range.first - merged[-1].last).days <= 1:
                merged[-1] = DateRange(
                    merged[-1].first, max(merged[-1].last, date_range.last)
                )
            else:
                merged.append(date_range)
        return cls(tuple(merged))

    @classmethod
    def of_days(cls, days: Iterable[date]) -> DaySet:
        """Create a set from individual dates."""
        return cls.of(DateRange(day, day) for day in days)

    def holds(self, column: str) -> Column:
        """Build a filter for dates in this set that supports predicate pushdown."""
        predicates = [
            date_range.holds(column)
            for date_range in self.ranges
            if date_range.num_days > 1
        ]
        if single_days := [
            date_literal(date_range.first)
            for date_range in self.ranges
            if date_range.num_days == 1
        ]:
            predicates.append(F.col(column).isin(single_days))
        return _any_of(predicates) if predicates else F.lit(False)


Days = DateRange | DaySet


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the time zone."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, dropping any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(day, "month").alias("month")


def next_day_at(day: Column | str, hour: int) -> Column:
    """Return the ``timestamp_ntz`` at ``hour`` on the day after ``day``."""
    return F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(hour)
    )


def interval_to_hours(interval: Column) -> Column:
    """Convert the interval between two timestamps to whole hours, truncating the remainder."""
    return interval.cast("interval hour").cast("bigint")


def format_timestamp_ntz(timestamp: Column) -> Column:
    """A local time to the second, like ``2025-03-09 02:30:00``.

    ``date_format`` would go through the session's zone and move times that daylight saving skips.
    """
    return F.substring(timestamp.cast("string"), 1, len("yyyy-mm-dd hh:mm:ss"))


def _any_of(predicates: list[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to keep the expression shallow."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )

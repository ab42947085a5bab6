"""Table partitioning by date period (identified by its start date) or by hash bucket."""

from __future__ import annotations

import calendar
from bisect import bisect_left, bisect_right
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange, Days, DaySet

UNDATED = "undated"
# Changing the bucket count would break existing bucketed tables.
_NUM_BUCKETS = 16


def hash_bucket(column: str) -> Column:
    """Return the partition value for a key column in a bucketed table."""
    return F.format_string(
        "bucket-%02d", F.pmod(F.xxhash64(column), F.lit(_NUM_BUCKETS))
    )


def collect_buckets(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct hash buckets of ``column`` to the driver."""
    return {row[0] for row in df.select(hash_bucket(column)).distinct().collect()}


class Grain(str, Enum):
    """The granularity of date partitions."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def period(self, column: str) -> Column:
        """Return the partition value for a date or timestamp column, or ``UNDATED`` for nulls."""
        day = F.col(column).cast("date")
        start = day if self is Grain.DAY else F.trunc(day, self.value)
        return F.coalesce(start.cast("string"), F.lit(UNDATED))

    def periods_of(self, df: DataFrame, column: str) -> set[str]:
        """Collect the distinct periods. Their number is bounded by date range, not row count."""
        return {row[0] for row in df.select(self.period(column)).distinct().collect()}

    def overlapping(self, periods: set[str], days: Days) -> set[str]:
        """Return the periods that overlap ``days``, without enumerating individual dates."""
        ordered, matches = sorted(periods), set()
        for span in days.ranges:
            start = bisect_left(ordered, self._span(span.first).first.isoformat())
            matches.update(
                ordered[start : bisect_right(ordered, span.last.isoformat())]
            )
        return matches

    def days_of(self, period: str) -> DateRange:
        """Return the date range of a period, which must not be ``UNDATED``."""
        return self._span(date.fromisoformat(period))

    def holds(self, periods: set[str], column: str) -> Column:
        """Build a predicate that matches dates in ``periods`` and can be pushed down to scans."""
        in_range = DaySet.of(map(self.days_of, periods - {UNDATED})).holds(column)
        return in_range | F.isnull(column) if UNDATED in periods else in_range

    def around(self, periods: set[str], before: int = 0, after: int = 0) -> set[str]:
        """Expand ``periods`` to cover ``before`` days earlier and ``after`` days later."""
        spans = (
            self.days_of(period).widened(before, after)
            for period in periods - {UNDATED}
        )
        days = (
            date.fromordinal(ordinal)
            for span in DaySet.of(spans).ranges
            for ordinal in range(span.first.toordinal(), span.last.toordinal() + 1)
        )
        return periods | {self._span(day).first.isoformat() for day in days}

    def _span(self, day: date) -> DateRange:
        if self is Grain.MONTH:
            offset = day.day - 1
            length = calendar.monthrange(day.year, day.month)[1]
        elif self is Grain.WEEK:
            offset, length = day.weekday(), DAYS_PER_WEEK
        else:
            offset, length = 0, 1
        return DateRange(day, day).widened(before=offset, after=length - 1 - offset)

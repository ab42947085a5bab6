"""Retail calendar tags (day type, festival, season), each derived independently from the date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TYPES = ("weekday", "friday", "weekend")
SEASONS = ("normal", "summer", "winter")
CALENDAR_TAG_COLUMNS = ("day_type", "is_festival", "season")

FRIDAY = 4
SUMMER_MONTHS = (4, 5, 6)
WINTER_MONTHS = (11, 12, 1)
# Inclusive start and end of each festival period, encoded as month * 100 + day.
FESTIVALS = ((101, 105), (1001, 1130), (1220, 1231))


def day_type(day: Column | str) -> Column:
    """Classify a date as ``weekday`` (Monday to Thursday), ``friday`` or ``weekend``."""
    weekday = F.weekday(day)
    return (
        F.when(weekday < FRIDAY, "weekday")
        .when(weekday == FRIDAY, "friday")
        .when(weekday > FRIDAY, "weekend")
    )


def is_festival(day: Column | str) -> Column:
    """Return true for dates in October or November, or from 20 December through 5 January."""
    month_day = F.month(day) * 100 + F.dayofmonth(day)
    return F.greatest(*(month_day.between(first, last) for first, last in FESTIVALS))


def season(day: Column | str) -> Column:
    """Classify a date as ``summer`` (April-June), ``winter`` (November-January) or ``normal``."""
    month = F.month(day)
    return (
        F.when(month.isin(*SUMMER_MONTHS), "summer")
        .when(month.isin(*WINTER_MONTHS), "winter")
        .when(month.isNotNull(), "normal")
    )


def calendar_tags(day: Column | str = "sale_date") -> dict[str, Column]:
    """Return all three tags keyed by column name for ``withColumns``. Null dates get null tags."""
    return {
        "day_type": day_type(day),
        "is_festival": is_festival(day),
        "season": season(day),
    }

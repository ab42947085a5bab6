"""The revenue-drop check.

Each day is compared with two independent baselines: the mean of the same weekday in prior weeks
(method 1) and the same day last week (method 2). A day with no rows counts as zero revenue when
checked, so a store with no sales triggers an alert, but that day is excluded from later baselines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    DAYS_PER_WEEK,
    DateRange,
    Days,
    DaySet,
    date_literal,
)
from tillstar.functions.money import nearest_mean, sum_amounts, sum_or_zero
from tillstar.functions.parsing import parse_date_argument
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import STORE_KEYS, daily_revenue

WEEKDAY_AVERAGE = 1
WEEK_OVER_WEEK = 2

ALERT_METRICS = ("revenue", "baseline", "pct_change")


@dataclass(frozen=True)
class DropRule:
    """Criteria for alerting on a revenue drop.

    ``threshold`` is the minimum drop that triggers an alert, as a fraction. The weekday average
    looks back ``weeks`` weeks and requires rows on at least ``min_days`` of those days.
    """

    threshold: float = 0.30
    weeks: int = 4
    min_days: int = 3
    methods: tuple[int, ...] = (WEEKDAY_AVERAGE, WEEK_OVER_WEEK)

    def __post_init__(self) -> None:
        if not self.threshold > 0:
            raise ValueError(f"threshold must be positive, not {self.threshold}")
        if not 1 <= self.min_days <= self.weeks:
            raise ValueError(f"min_days must lie between 1 and weeks ({self.weeks})")
        if not self.methods or not set(self.methods) <= {
            WEEKDAY_AVERAGE,
            WEEK_OVER_WEEK,
        }:
            raise ValueError(
                f"methods must be {WEEKDAY_AVERAGE}, {WEEK_OVER_WEEK} or both"
            )

    @property
    def reach(self) -> int:
        """The lookback in days from a check date to its oldest baseline date."""
        return self.weeks * DAYS_PER_WEEK

    def baseline(self, method: int) -> Column:
        """Return a method's baseline for a :func:`weekday_history` row, or null if unusable."""
        if method == WEEKDAY_AVERAGE:
            average = F.col("trailing_avg")
            return F.when(
                (F.col("days_found") >= self.min_days) & (average > 0), average
            )
        return F.when(F.col("last_week") > 0, F.col("last_week").cast("double"))

    def change(self, method: int) -> Column:
        """Return the relative revenue change from a method's baseline: -0.341 is a 34.1% drop."""
        baseline = self.baseline(method)
        return (F.col("revenue").cast("double") - baseline) / baseline

    def flags(self, method: int) -> Column:
        """Return whether a method triggers an alert; never null."""
        return F.coalesce(self.change(method) <= -self.threshold, F.lit(False))


DEFAULT_RULE = DropRule()


def get_check_date(run_date: date | str | None = None) -> date:
    """Return the day before ``run_date``. The run date defaults to today."""
    run_date = date.today() if run_date is None else parse_date_argument(run_date)
    if run_date == date.min:
        raise ValueError(f"there is no day before {run_date}")
    return run_date - timedelta(days=1)


def get_required_days(days: Days, weeks: int) -> DaySet:
    """Return the dates a source must read: the check dates and their baseline dates."""
    offsets = range(0, -(weeks + 1) * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    return DaySet.of(
        date_range.shifted(offset)
        for date_range in days.ranges
        for offset in offsets
        if date_range.last.toordinal() + offset >= date.min.toordinal()
    )


def build_required_days_filter(days: Days, weeks: int) -> Column:
    """Build a ``sale_date`` predicate for the check and baseline dates that supports pushdown."""
    return get_required_days(days, weeks).holds("sale_date")


def explode_to_checks(
    daily: DataFrame, weeks: int, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Explode daily totals to the checks that use them, adding ``check_date`` and ``weeks_back``.

    No date spine is needed: a day with no sales still gets rows from the preceding weeks. Totals
    are repartitioned by series before the explode, so the aggregation needs no further shuffle.
    """
    return (
        repartition_by_keys(daily, *keys)
        .withColumn("weeks_back", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .withColumn(
            "check_date", F.date_add("sale_date", F.col("weeks_back") * DAYS_PER_WEEK)
        )
    )


def aggregate_checks(
    exploded: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Aggregate the output of :func:`explode_to_checks` into the metrics both methods need."""
    weeks_back = F.col("weeks_back")
    revenue = F.col("revenue")
    prior_revenue = F.when(weeks_back > 0, revenue)
    return exploded.groupBy(*keys, "check_date").agg(
        sum_or_zero(F.when(weeks_back == 0, revenue)).alias("revenue"),
        sum_or_zero(F.when(weeks_back == 1, revenue)).alias("last_week"),
        # A day with only null amounts counts as a trading day but is excluded from the average.
        F.count_if(weeks_back > 0).cast("int").alias("days_found"),
        nearest_mean(sum_amounts(prior_revenue), F.count(prior_revenue)).alias(
            "trailing_avg"
        ),
    )


def weekday_history(
    daily: DataFrame, days: Days, weeks: int, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Compute ``revenue``, ``last_week``, ``days_found`` and ``trailing_avg``.

    Returns one row per series and check date, provided the series has data on that date or on one
    of its baseline dates.
    """
    exploded = explode_to_checks(
        daily.filter(build_required_days_filter(days, weeks)), weeks, keys
    )
    return aggregate_checks(exploded.filter(days.holds("check_date")), keys)


def flag_drops(
    history: DataFrame, rule: DropRule, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Return one row per series, check date and method that triggers an alert."""
    method_results = (
        F.struct(
            F.lit(method).alias("method"),
            rule.baseline(method).alias("baseline"),
            rule.change(method).alias("pct_change"),
        )
        for method in sorted(set(rule.methods))
    )
    return (
        history.select(
            "check_date",
            *keys,
            F.col("revenue").cast("double"),
            F.inline(F.array(*method_results)),
        )
        .filter(F.col("pct_change") <= -rule.threshold)
        .select("check_date", "method", *keys, *ALERT_METRICS)
    )


def store_alerts(history: DataFrame, stores: DataFrame, rule: DropRule) -> DataFrame:
    """Return the alerts for known stores, enriched with the store name."""
    return (
        flag_drops(history, rule)
        .join(stores, "store_id")
        .select("check_date", "method", "store_id", "store_name", *ALERT_METRICS)
    )


def anomaly_backfill(
    sales: DataFrame, stores: DataFrame, days: Days, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Compute alerts for all stores over a date range or set of dates in a single scan."""
    return store_alerts(
        weekday_history(daily_revenue(sales), days, rule.weeks), stores, rule
    )


def anomaly_check(
    sales: DataFrame,
    stores: DataFrame,
    run_date: date | str | None = None,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the alerts for the day before ``run_date``, ordered by method and store."""
    day = get_check_date(run_date)
    return anomaly_backfill(sales, stores, DateRange(day, day), rule).orderBy(
        "method", "store_id"
    )


def weekday_average_drops(
    sales: DataFrame, stores: DataFrame, day: date, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts for ``day`` against the mean of the same weekday in prior weeks."""
    average_rule = replace(rule, methods=(WEEKDAY_AVERAGE,))
    return anomaly_backfill(sales, stores, DateRange(day, day), average_rule)


def week_over_week_drops(
    sales: DataFrame, stores: DataFrame, day: date, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts for ``day`` against the same day of the previous week."""
    week_over_week_rule = replace(rule, methods=(WEEK_OVER_WEEK,), weeks=1, min_days=1)
    return anomaly_backfill(sales, stores, DateRange(day, day), week_over_week_rule)


def store_day_revenue(sales: DataFrame, stores: DataFrame, day: date) -> DataFrame:
    """Return each store's revenue on ``day``, or 0 if it had no sales."""
    totals = daily_revenue(sales.filter(F.col("sale_date") == date_literal(day)))
    return stores.join(totals, "store_id", "left").select(
        "store_id", "store_name", F.coalesce("revenue", F.lit(0)).alias("revenue")
    )


def weekday_baseline(
    sales: DataFrame, stores: DataFrame, day: date, weeks: int = DEFAULT_RULE.weeks
) -> DataFrame:
    """Return each store's mean same-weekday revenue in the weeks before ``day``, 0 if unknown."""
    history = weekday_history(daily_revenue(sales), DateRange(day, day), weeks)
    return (
        stores.join(history, "store_id", "left")
        .select("store_id", "days_found", "trailing_avg")
        .fillna({"days_found": 0, "trailing_avg": 0.0})
    )

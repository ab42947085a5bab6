"""Further detectors for what the plain revenue-drop check misses or flags needlessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arrays import let, twice_median
from tillstar.functions.dates import DAYS_PER_WEEK, DateRange, date_literal
from tillstar.functions.money import (
    TOTAL_TYPE,
    growth_rate,
    nearest_mean,
    ratio,
    sum_amounts,
)
from tillstar.operators import drops
from tillstar.operators.drops import DEFAULT_RULE, DropRule
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import daily_revenue, of_known_stores, store_day_totals
from tillstar.sources.scratch import materialize


def region_category_drops(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Run the check on each region's revenue per category, where store totals may hide a loss."""
    keys = ("region", "category")
    daily = daily_revenue(
        sales.join(products, "product_id").join(stores, "store_id"), keys
    )
    return drops.flag_drops(
        drops.weekday_history(daily, days, rule.weeks, keys), rule, keys
    )


def chain_adjusted_drops(
    sales: DataFrame, stores: DataFrame, days: DateRange, drop_pct: int = 30
) -> DataFrame:
    """Flag week-over-week drops that go beyond the move of all other stores.

    A store is ``expected`` to change as the rest of the chain did, so the end of a festival, which
    hits every store, raises no alarm.
    """
    history = materialize(
        of_known_stores(
            drops.weekday_history(daily_revenue(sales), days, weeks=1), stores
        ).select("check_date", "store_id", "revenue", "last_week")
    )
    chain = history.groupBy("check_date").agg(
        sum_amounts("revenue").alias("chain_now"),
        sum_amounts("last_week").alias("chain_before"),
    )
    revenue = F.col("revenue")
    last_week = F.col("last_week")
    others_now = F.col("chain_now") - revenue
    others_before = F.col("chain_before") - last_week
    # Both are multiplied by others_before, so that they can be compared without dividing.
    achieved = revenue * others_before
    due = last_week * others_now
    return (
        # The broadcast side has one row per checked day.
        history.join(F.broadcast(chain), "check_date")
        .filter((last_week > 0) & (others_now > 0) & (others_before > 0))
        .filter(achieved * 100 <= due * (100 - drop_pct))
        .select(
            *history.columns,
            (due.cast("double") / others_before).alias("expected"),
            ((achieved - due).cast("double") / due).alias("pct_change"),
        )
    )


def robust_revenue_outliers(
    sales: DataFrame,
    stores: DataFrame,
    weeks: int = 12,
    min_days: int = 6,
    max_mads: int = 5,
) -> DataFrame:
    """Flag drops and spikes by each store's own spread on that weekday.

    A day is an outlier if it lies more than ``max_mads`` median absolute deviations from the
    median of the same weekday in the ``weeks`` before. Its ``score`` is that distance, signed.
    """
    same_weekday = (
        Window.partitionBy("store_id", F.weekday("sale_date"))
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    history = F.col("history")

    def spread(median_x2: Column) -> Column:
        deviations_x2 = F.transform(
            history, lambda total: F.abs(total + total - median_x2)
        )
        mad_x4 = let(F.sort_array(deviations_x2), twice_median)
        return F.struct(median_x2.alias("median_x2"), mad_x4.alias("mad_x4"))

    distance_x4 = F.col("revenue") * 4 - F.col("median_x2") * 2
    mad_x4 = F.col("mad_x4")
    return (
        repartition_by_keys(store_day_totals(sales, stores), "store_id")
        .withColumn("history", F.collect_list("revenue").over(same_weekday))
        .filter(F.size(history) >= min_days)
        # As a generator, the spread is computed once and not again for the filter below.
        .select(
            "*",
            F.inline(F.array(let(let(F.sort_array(history), twice_median), spread))),
        )
        .filter((mad_x4 > 0) & (F.abs(distance_x4) > mad_x4 * max_mads))
        .select(
            "store_id",
            "sale_date",
            "revenue",
            (F.col("median_x2").cast("double") / 2).alias("median_revenue"),
            (mad_x4.cast("double") / 4).alias("mad"),
            ratio(distance_x4, mad_x4).alias("score"),
        )
    )


def clean_baseline_drops(
    sales: DataFrame,
    stores: DataFrame,
    days: DateRange,
    drop_pct: int = 30,
    weeks: int = 8,
    min_days: int = 3,
    max_days: int = 4,
) -> DataFrame:
    """Flag drops against the latest unflagged days, so that a long slump cannot hide itself.

    The baseline is the mean of up to ``max_days`` such days on the same weekday of the ``weeks``
    before. Each verdict depends on earlier ones, so every store and weekday is folded in date
    order; such a series has one entry per week of the range.
    """
    span = days.widened(before=weeks * DAYS_PER_WEEK)
    flagged_days = _flag_drops_sequentially(days, drop_pct, weeks, min_days, max_days)
    revenue = F.coalesce("revenue", F.lit(0))
    days_used = F.col("days_used")
    return (
        repartition_by_keys(
            store_day_totals(sales.filter(span.holds("sale_date")), stores), "store_id"
        )
        .groupBy("store_id", F.weekday("sale_date"))
        .agg(
            F.min("sale_date").alias("first_day"),
            F.map_from_entries(F.collect_list(F.struct("sale_date", "revenue"))).alias(
                "totals"
            ),
        )
        .select("store_id", F.inline(flagged_days))
        .select(
            "check_date",
            "store_id",
            revenue.alias("revenue"),
            "days_used",
            nearest_mean(F.col("clean_total"), days_used).alias("baseline"),
            growth_rate(
                (revenue * days_used).cast(TOTAL_TYPE), F.col("clean_total")
            ).alias("pct_change"),
        )
    )


def _flag_drops_sequentially(
    days: DateRange, drop_pct: int, weeks: int, min_days: int, max_days: int
) -> Column:
    """The flagged days of a weekly series, given as its ``first_day`` and a map of ``totals``.

    The fold carries the latest clean days, newest first, and the days flagged so far.
    """
    day_schema = f"struct<check_date:date,revenue:{TOTAL_TYPE},days_used:int,clean_total:{TOTAL_TYPE}>"
    no_days = F.array().cast(f"array<{day_schema}>")

    def progress(clean: Column, flagged: Column) -> Column:
        return F.struct(clean.alias("clean"), flagged.alias("flagged"))

    def describe(day: Column, clean: Column) -> Column:
        zero = F.lit(0).cast(TOTAL_TYPE)
        clean_total = F.aggregate(
            clean, zero, lambda sum_, d: (sum_ + d["revenue"]).cast(TOTAL_TYPE)
        )
        return F.struct(day, F.col("totals")[day], F.size(clean), clean_total).cast(
            day_schema
        )

    def step(state: Column, day: Column) -> Column:
        def decide(today: Column) -> Column:
            revenue = F.coalesce(today["revenue"], F.lit(0))
            total = today["clean_total"]
            dropped = (
                (day >= date_literal(days.first))
                & (today["days_used"] >= min_days)
                & (total > 0)
                & (revenue * (today["days_used"] * 100) <= total * (100 - drop_pct))
            )
            latest_clean = F.slice(
                F.concat(F.array(today), state["clean"]), 1, max_days
            )
            more_flagged = F.concat(state["flagged"], F.array(today))
            return (
                F.when(dropped, progress(state["clean"], more_flagged))
                .when(
                    today["revenue"].isNotNull(),
                    progress(latest_clean, state["flagged"]),
                )
                .otherwise(state)
            )

        oldest = F.date_sub(day, weeks * DAYS_PER_WEEK)
        recent = F.filter(
            state["clean"], lambda earlier: earlier["check_date"] >= oldest
        )
        return let(let(recent, lambda clean: describe(day, clean)), decide)

    weekly = F.sequence("first_day", date_literal(days.last), F.expr("interval 1 week"))
    return F.aggregate(weekly, progress(no_days, no_days), step)["flagged"]

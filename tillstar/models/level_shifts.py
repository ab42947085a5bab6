"""Detection of level shifts in a store's revenue share, which a rolling baseline would soon mask."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange, date_literal
from tillstar.functions.money import ratio, sum_or_zero
from tillstar.models.selection import select_best_per_store
from tillstar.operators.series import of_known_stores


def revenue_level_shifts(
    sales: DataFrame,
    stores: DataFrame,
    first_day: date,
    weeks: int,
    min_segment_weeks: int = 8,
) -> DataFrame:
    """Find the change point in each store's weekly revenue share and the mean before and after it.

    The change point minimizes squared error, with at least ``min_segment_weeks`` on each side.
    Weeks start on the weekday of ``first_day``. Stores with a constant share are omitted.
    """
    window = Window.partitionBy("store_id")
    # Both window frames are expanding, so all splits are scored in one pass per direction.
    before = window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    after = window.orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, 0)
    week, variance = F.col("week"), F.var_pop("share")
    splits = (
        _weekly_shares(sales, stores, first_day, weeks)
        .select(
            "store_id",
            "week",
            F.date_add(date_literal(first_day), week * DAYS_PER_WEEK).alias(
                "shift_week"
            ),
            F.avg("share").over(before).alias("share_before"),
            F.avg("share").over(after).alias("share_after"),
            (
                variance.over(before) * week + variance.over(after) * (weeks - week)
            ).alias("loss"),
            (F.min("share").over(window) < F.max("share").over(window)).alias("varies"),
        )
        .filter(
            F.col("varies") & week.between(min_segment_weeks, weeks - min_segment_weeks)
        )
    )
    return select_best_per_store(splits, "loss", "week").drop("week", "loss", "varies")


def _weekly_shares(
    sales: DataFrame, stores: DataFrame, first_day: date, weeks: int
) -> DataFrame:
    """Return the chain revenue ``share`` of each store with sales, for every 0-based ``week``."""
    date_range = DateRange.starting(first_day, weeks * DAYS_PER_WEEK)
    week = (F.datediff("sale_date", date_literal(first_day)) / DAYS_PER_WEEK).cast(
        "int"
    )
    store_totals = of_known_stores(
        sales.filter(date_range.holds("sale_date"))
        .groupBy("store_id", week.alias("week"))
        .agg(sum_or_zero("total_amount").alias("revenue")),
        stores,
    )
    chain_totals = store_totals.groupBy("week").agg(
        F.sum("revenue").alias("chain_revenue")
    )
    share = ratio(F.col("revenue"), F.col("chain_revenue"))
    return (
        # Safe to broadcast: one row per week.
        store_totals.join(F.broadcast(chain_totals), "week")
        .groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", share))).alias("shares")
        )
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .withColumn("share", F.coalesce(F.col("shares")[F.col("week")], F.lit(0.0)))
        .drop("shares")
    )

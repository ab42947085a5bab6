"""Daily revenue time series shared by the checks, trends and models.

Sales are always aggregated to daily grain first. Partial aggregation runs map-side, so downstream
steps see at most one row per store and calendar day regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, date_literal
from tillstar.functions.money import sum_amounts
from tillstar.operators.partitioning import repartition_by_keys

STORE_KEYS = ("store_id",)
STORE_DAY_KEYS = ("store_id", "sale_date")


def daily_revenue(sales: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Sum ``revenue`` per key and ``sale_date`` with sales; it is null if all amounts are null."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy(*keys, "sale_date")
        .agg(sum_amounts("total_amount").alias("revenue"))
    )


def of_known_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Filter to rows whose ``store_id`` is in the store dimension."""
    return rows.join(stores.select("store_id"), "store_id", "left_semi")


def store_day_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return ``revenue`` for each known store and day with at least one non-null amount."""
    return of_known_stores(
        daily_revenue(sales.filter(F.col("total_amount").isNotNull())), stores
    )


def trading_days(
    daily_totals: DataFrame, stores: DataFrame, days: DateRange
) -> DataFrame:
    """Return each known store's trading days, with the day before the next one as ``quiet_until``.

    A sentinel row per store, dated the day before the range, covers the gap before its first sale.
    """
    store_days = of_known_stores(daily_totals.filter(days.holds("sale_date")), stores)
    sentinel_rows = stores.select(
        "store_id", F.date_sub(date_literal(days.first), 1).alias("sale_date")
    )
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return repartition_by_keys(
        store_days.unionByName(sentinel_rows, allowMissingColumns=True), "store_id"
    ).withColumn(
        "quiet_until",
        F.coalesce(F.date_sub(next_sale_date, 1), date_literal(days.last)),
    )


def densify_daily_revenue(
    daily_totals: DataFrame, stores: DataFrame, days: DateRange
) -> DataFrame:
    """Return one row per known store and day, with zero-filled ``revenue`` and a ``traded`` flag."""
    filled = trading_days(daily_totals, stores, days).withColumn(
        "day", F.explode(F.sequence("sale_date", "quiet_until"))
    )
    is_trading_day = F.col("day") == F.col("sale_date")
    return filled.filter(days.holds("day")).select(
        "store_id",
        F.col("day").alias("sale_date"),
        F.coalesce(F.when(is_trading_day, F.col("revenue")), F.lit(0)).alias("revenue"),
        is_trading_day.alias("traded"),
    )

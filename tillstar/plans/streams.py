"""Entry points that run each streaming job until all available files are processed.

Rerunning a query with the same ``warehouse`` reads only files that arrived since the last run.
``files_per_batch`` limits the size of a micro-batch and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DateRange
from tillstar.operators.drops import DEFAULT_RULE, DropRule
from tillstar.plans.defaults import HISTORY
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.locations import Target, open_warehouse
from tillstar.sources.tables import (
    LOADED_SALES,
    PRODUCTS,
    SALES,
    SALES_FEED,
    STORE_DAY_CAPS,
    STORES,
)
from tillstar.streaming import feed, live_reports, silences, watches


def stream_feed_ingest(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each line of incoming sales files exactly once and return a receipt per file."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    lines = source.stream(SALES_FEED, files_per_batch)
    feed.start_feed_ingest(lines, source, target).awaitTermination()
    return feed.read_receipts(target)


def stream_store_day_totals(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update live totals per store and day, separating out rows more than three days late."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(LOADED_SALES, files_per_batch)
    live_reports.start_store_day_totals(sales, target).awaitTermination()
    return target.read(live_reports.LIVE_STORE_DAYS)


def stream_regional_performance(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the live regional performance report for each month."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(SALES, files_per_batch)
    live_reports.start_regional_performance(
        sales, source.read(STORES), target
    ).awaitTermination()
    return target.read(live_reports.LIVE_REGIONS)


def stream_top_products(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the live top ten products for each trailing seven-day window."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(SALES, files_per_batch)
    live_reports.start_top_products(
        sales, source.read(PRODUCTS), target
    ).awaitTermination()
    return target.read(live_reports.LIVE_TOP_PRODUCTS)


def stream_drop_alerts(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    rule: DropRule = DEFAULT_RULE,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise and retract revenue-drop alerts as sales arrive."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(SALES, files_per_batch)
    watches.start_drop_alerts(
        sales, source.read(STORES), target, days, rule
    ).awaitTermination()
    return target.read(watches.LIVE_ALERTS)


def stream_cap_crossings(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect when a store's cumulative daily revenue first exceeds its cap."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(LOADED_SALES, files_per_batch)
    watches.start_cap_crossings(
        sales, source.read(STORE_DAY_CAPS), target
    ).awaitTermination()
    return target.read(watches.CAP_CROSSINGS)


def stream_upload_silences(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect gaps of more than 36 hours in each store's uploads."""
    source = ParquetFolder(spark, folder)
    target = open_warehouse(spark, warehouse)
    sales = source.stream(LOADED_SALES, files_per_batch)
    silences.start_upload_silences(
        sales, source.read(STORES), target
    ).awaitTermination()
    return silences.read_silences(target)

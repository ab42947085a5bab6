"""Dashboard reports and related drill-down and trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DateRange
from tillstar.jobs import dashboard
from tillstar.operators import reports, trends
from tillstar.plans.defaults import HISTORY
from tillstar.sources.locations import (
    Location,
    Target,
    open_source,
    open_warehouse,
    read_tables,
)
from tillstar.sources.tables import PRODUCTS, SALES, STORES


def sales_by_category(spark: SparkSession, data: Location) -> DataFrame:
    """Aggregate revenue, units and transactions by product category."""
    return reports.sales_by_category(*read_tables(spark, data, SALES, PRODUCTS))


def monthly_revenue(spark: SparkSession, data: Location) -> DataFrame:
    """Aggregate revenue and transactions by calendar month."""
    return reports.monthly_revenue(*read_tables(spark, data, SALES))


def top_products(spark: SparkSession, data: Location, *, n: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    return reports.top_products(*read_tables(spark, data, SALES, PRODUCTS), n)


def regional_performance(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each region's totals and its average revenue per store with sales."""
    return reports.regional_performance(*read_tables(spark, data, SALES, STORES))


def dashboard_refresh(
    spark: SparkSession, data: Location, *, warehouse: Target = None
) -> DataFrame:
    """Publish the four dashboard reports atomically and return all published rows."""
    target = open_warehouse(spark, warehouse)
    dashboard.refresh_dashboard(open_source(spark, data), target)
    return dashboard.read_dashboard(target)


def sales_cube(spark: SparkSession, data: Location) -> DataFrame:
    """Build a sales cube over region, category and month, including subtotals."""
    return trends.sales_cube(*read_tables(spark, data, SALES, STORES, PRODUCTS))


def monthly_growth(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Compute month-on-month and year-on-year growth and year-to-date totals by category."""
    return trends.monthly_growth(*read_tables(spark, data, SALES, PRODUCTS), days)


def same_store_growth(spark: SparkSession, data: Location) -> DataFrame:
    """Compute year-on-year growth by region and month for stores with sales in both years."""
    return trends.same_store_growth(*read_tables(spark, data, SALES, STORES))


def top_products_per_store(
    spark: SparkSession, data: Location, *, n: int = 10
) -> DataFrame:
    """Return the top products by revenue for each store."""
    return trends.top_products_per_store(
        *read_tables(spark, data, SALES, STORES, PRODUCTS), n
    )


def store_league_table(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each store's monthly rank and share within its region."""
    return trends.store_league_table(*read_tables(spark, data, SALES, STORES))


def rolling_store_revenue(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return gap-filled daily revenue per store, with trailing 7-day and 28-day totals."""
    return trends.rolling_store_revenue(*read_tables(spark, data, SALES, STORES), days)

"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import extracts
from tillstar.operators import estimates
from tillstar.sources.locations import (
    Location,
    Target,
    open_source,
    open_warehouse,
    read_tables,
)
from tillstar.sources.tables import PRODUCTS, SALES, STORES


def approx_customer_reach(
    spark: SparkSession, data: Location, *, warehouse: Target = None
) -> DataFrame:
    """Estimate distinct buyers per region and month by merging stored sketches."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    return estimates.customer_reach(extracts.store_buyer_sketches(source, target))


def approx_store_day_quantiles(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate percentiles of store-day revenue for each type of day in the retail calendar."""
    return estimates.store_day_quantiles(*read_tables(spark, data, SALES, STORES))


def approx_frequent_customers(
    spark: SparkSession, data: Location, *, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: customers that account for a large share of all transactions."""
    return estimates.frequent_customers(*read_tables(spark, data, SALES), one_in)


def sampled_category_revenue(
    spark: SparkSession,
    data: Location,
    *,
    one_in: int = 10,
    seed: int = 1,
    warehouse: Target = None,
) -> DataFrame:
    """Write a sample of the sales and use it to estimate revenue per category."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    sample = extracts.store_sales_sample(source, target, one_in, seed)
    sales = source.read(SALES)
    products = source.read(PRODUCTS)
    return estimates.estimate_category_revenue(sample, sales, products, one_in)

"""Customer analytics and market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import affinity, customers
from tillstar.sources.locations import Location, read_tables
from tillstar.sources.tables import CUSTOMERS, PRODUCTS, SALES


def segment_performance(spark: SparkSession, data: Location) -> DataFrame:
    """Return revenue, buyer count and revenue per buyer for each customer segment and category."""
    return customers.segment_performance(
        *read_tables(spark, data, SALES, CUSTOMERS, PRODUCTS)
    )


def customer_revenue_classes(spark: SparkSession, data: Location) -> DataFrame:
    """Rank all customers by revenue and assign ABC classes by cumulative revenue share."""
    return customers.customer_revenue_classes(
        *read_tables(spark, data, SALES, CUSTOMERS)
    )


def customer_cohort_retention(spark: SparkSession, data: Location) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return customers.customer_cohort_retention(
        *read_tables(spark, data, SALES, CUSTOMERS)
    )


def product_pair_affinity(spark: SparkSession, data: Location) -> DataFrame:
    """Return product pairs bought on the same visit, with their lift."""
    return affinity.product_pair_affinity(*read_tables(spark, data, SALES, PRODUCTS))

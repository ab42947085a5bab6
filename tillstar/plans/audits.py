"""Data quality audits of the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import extracts
from tillstar.models import unusual_sales
from tillstar.operators import audits
from tillstar.sources.locations import (
    Location,
    Target,
    open_source,
    open_warehouse,
    read_tables,
)
from tillstar.sources.tables import LOADED_SALES, PRODUCTS, SALES


def star_integrity_audit(
    spark: SparkSession, data: Location, *, warehouse: Target = None
) -> DataFrame:
    """Write sales that violate a constraint and return the row count and amount per constraint."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    return audits.integrity_summary(extracts.store_failing_sales(source, target))


def repeated_sales_audit(spark: SparkSession, data: Location) -> DataFrame:
    """Find suspected duplicate sales and the excess revenue they add."""
    return audits.repeated_sales(*read_tables(spark, data, LOADED_SALES))


def load_delay_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Profile ingestion latency per store."""
    return audits.load_delay_profile(*read_tables(spark, data, LOADED_SALES))


def unusual_sales_rows(
    spark: SparkSession, data: Location, *, min_score: float = 5.0
) -> DataFrame:
    """Find likely data entry errors, with their anomaly score, cause and revenue impact."""
    return unusual_sales.unusual_sales_rows(
        *read_tables(spark, data, SALES, PRODUCTS), min_score
    )

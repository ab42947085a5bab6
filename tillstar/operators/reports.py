"""The four dashboard reports.

Sales are aggregated per product or store before joining to a dimension, so each join handles one
row per id regardless of key skew. All rows are included, even duplicates and refunds, and strings
are compared without normalisation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import per_head, sum_amounts
from tillstar.sources.scratch import materialize

PRODUCT_LABEL_COLUMNS = ("product_name", "category")


class Reports(NamedTuple):
    """The four reports. Each field matches the output of the function with the same name."""

    sales_by_category: DataFrame
    monthly_revenue: DataFrame
    top_products: DataFrame
    regional_performance: DataFrame


def sales_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``total_revenue``, ``total_units`` and ``num_transactions`` per key."""
    return _aggregate_totals(sales.groupBy(*keys))


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll :func:`sales_totals` up to a coarser grain."""
    return [
        sum_amounts("total_revenue").alias("total_revenue"),
        F.sum("total_units").alias("total_units"),
        F.sum("num_transactions").alias("num_transactions"),
    ]


def roll_up_stores(store_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals that have one row per key and store, adding the revenue per selling store."""
    return (
        store_totals.groupBy(*keys)
        .agg(*rollup_aggregates(), F.count("store_id").alias("selling_stores"))
        .withColumn(
            "avg_revenue_per_store",
            per_head(F.col("total_revenue"), F.col("selling_stores")),
        )
    )


def revenue_sort_order(*tie_breakers: str) -> list[Column]:
    """Return sort expressions for descending revenue, with nulls first so they get noticed."""
    return [F.desc_nulls_first("total_revenue"), *map(F.asc_nulls_last, tie_breakers)]


def top_products_per_group(
    product_totals: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` products by revenue in each group, with their rank in ``place``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            *revenue_sort_order(*PRODUCT_LABEL_COLUMNS)
        )
    )
    return product_totals.withColumn("place", rank).filter(F.col("place") <= n)


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, units and transactions for each category with sales."""
    return _category_report(
        sales_totals(sales, "product_id").join(products, "product_id")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue and transactions for each calendar month with sales; null dates sort last."""
    return _month_report(sales_totals(sales, month_start("sale_date")))


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, merging ids that share a name and category."""
    return _product_report(
        sales_totals(sales, "product_id").join(products, "product_id"), n
    )


def regional_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each region's totals and its average revenue per store with sales."""
    return _region_report(sales_totals(sales, "store_id").join(stores, "store_id"))


def report_totals(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate per product, per store and per month in one scan, each split by ``extra_keys``."""
    keys = ("product_id", "store_id", "month")
    grouped = sales.select("*", month_start("sale_date")).groupingSets(
        [[*extra_keys, key] for key in keys], *extra_keys, *keys
    )
    return _aggregate_totals(grouped, (F.grouping("month") == 0).alias("is_month"))


def build_reports(
    totals: DataFrame, products: DataFrame, stores: DataFrame, n: int = 10
) -> Reports:
    """Build all four reports from :func:`report_totals`, reading inputs once for consistency."""
    totals = materialize(
        totals.groupBy("product_id", "store_id", "month", "is_month")
        .agg(*rollup_aggregates())
        .join(products.withColumn("is_product", F.lit(True)), "product_id", "left")
        .join(stores.withColumn("is_store", F.lit(True)), "store_id", "left")
    )
    return Reports(
        _category_report(totals.filter("is_product")),
        _month_report(totals.filter("is_month")),
        _product_report(totals.filter("is_product"), n),
        _region_report(totals.filter("is_store")),
    )


def _aggregate_totals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        sum_amounts("total_amount").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
        F.count("*").alias("num_transactions"),
        *extra_aggs,
    )


def _category_report(product_totals: DataFrame) -> DataFrame:
    return (
        product_totals.groupBy("category")
        .agg(*rollup_aggregates())
        .orderBy(*revenue_sort_order("category"))
    )


def _month_report(month_totals: DataFrame) -> DataFrame:
    revenue = F.col("total_revenue").alias("monthly_revenue")
    report = month_totals.select("month", revenue, "num_transactions")
    return report.orderBy(F.asc_nulls_last("month"))


def _product_report(product_totals: DataFrame, n: int) -> DataFrame:
    merged = (
        product_totals.groupBy(*PRODUCT_LABEL_COLUMNS)
        .agg(*rollup_aggregates())
        .drop("num_transactions")
    )
    return merged.orderBy(*revenue_sort_order(*PRODUCT_LABEL_COLUMNS)).limit(n)


def _region_report(store_totals: DataFrame) -> DataFrame:
    report = roll_up_stores(store_totals, "region").drop("selling_stores")
    return report.orderBy(*revenue_sort_order("region"))

"""Jobs that publish the four reports as dashboard tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators import reports
from tillstar.sources.tables import PRODUCTS, SALES, STORES, Source, Table
from tillstar.sources.warehouse import Transaction, Warehouse

_TOTALS_DDL = "total_revenue decimal(28,2), total_units bigint"

SALES_BY_CATEGORY = Table(
    "sales_by_category", f"category string, {_TOTALS_DDL}, num_transactions bigint"
)
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    "month date, monthly_revenue decimal(28,2), num_transactions bigint",
)
TOP_PRODUCTS = Table(
    "top_products", f"product_name string, category string, {_TOTALS_DDL}"
)
REGIONAL_PERFORMANCE = Table(
    "regional_performance",
    f"region string, {_TOTALS_DDL}, num_transactions bigint, avg_revenue_per_store decimal(28,2)",
)
# Per-partition aggregates of the warehouse's sales table, used to build the reports.
REPORT_TOTALS = Table(
    "report_totals",
    "period_start date, product_id bigint, store_id bigint, month date, is_month boolean, "
    f"{_TOTALS_DDL}, num_transactions bigint",
    dated_by="period_start",
)

_AGGREGATED_VERSIONS_KEY = "dashboard_totalled_versions"


def refresh_dashboard(source: Source, warehouse: Warehouse) -> None:
    """Atomically replace all four report tables. The old versions stay readable until commit."""
    with warehouse.edit() as txn:
        if warehouse.is_same_place(source):
            refresh_dashboard_incrementally(txn)
        else:
            _publish_reports(reports.report_totals(source.read(SALES)), source, txn)


def refresh_dashboard_incrementally(txn: Transaction) -> None:
    """Refresh the reports from the warehouse's sales, scanning only changed partitions."""
    aggregated_versions = txn.marks.get(_AGGREGATED_VERSIONS_KEY, {})
    current_versions = txn.versions(SALES)
    changed = {
        period for period, _ in aggregated_versions.items() ^ current_versions.items()
    }
    period_start = txn.grain.period("sale_date").try_cast("date")
    sales = txn.read_periods(SALES, changed).withColumn("period_start", period_start)
    txn.swap_periods(
        REPORT_TOTALS, changed, reports.report_totals(sales, "period_start")
    )
    txn.marks[_AGGREGATED_VERSIONS_KEY] = current_versions
    _publish_reports(txn.read(REPORT_TOTALS), txn, txn)


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Union all published reports into one schema, numbering rows in each report's sort order."""
    snapshot = warehouse.current()
    renames = {
        SALES_BY_CATEGORY: {"category": "label", "total_revenue": "revenue"},
        MONTHLY_REVENUE: {"month": "label", "monthly_revenue": "revenue"},
        TOP_PRODUCTS: {"product_name": "label", "total_revenue": "revenue"},
        REGIONAL_PERFORMANCE: {"region": "label", "total_revenue": "revenue"},
    }
    report_dfs = (
        snapshot.read(table)
        .withColumnsRenamed(column_mapping)
        .withColumns(
            {"report": F.lit(table.name), "label": F.col("label").cast("string")}
        )
        for table, column_mapping in renames.items()
    )
    sort_key = F.when(F.col("report") != MONTHLY_REVENUE.name, F.col("revenue"))
    report_window = Window.partitionBy("report").orderBy(
        sort_key.desc_nulls_first(),
        F.asc_nulls_last("label"),
        F.asc_nulls_last("category"),
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), report_dfs
    ).select(
        "report",
        F.row_number().over(report_window).alias("row_no"),
        "label",
        "category",
        "revenue",
        "total_units",
        "num_transactions",
        "avg_revenue_per_store",
    )


def _publish_reports(totals: DataFrame, dimensions: Source, txn: Transaction) -> None:
    results = reports.build_reports(
        totals, dimensions.read(PRODUCTS), dimensions.read(STORES)
    )
    txn.replace_all(
        {
            SALES_BY_CATEGORY: results.sales_by_category,
            MONTHLY_REVENUE: results.monthly_revenue,
            TOP_PRODUCTS: results.top_products,
            REGIONAL_PERFORMANCE: results.regional_performance,
        }
    )

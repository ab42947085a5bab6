"""Streaming sales totals and rankings, updated incrementally from out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import DAYS_PER_WEEK, month_start
from tillstar.functions.money import sum_amounts, sum_or_zero
from tillstar.jobs.merging import merge_totals
from tillstar.operators.reports import (
    PRODUCT_LABEL_COLUMNS,
    top_products_per_group,
    roll_up_stores,
    sales_totals,
)
from tillstar.operators.series import STORE_DAY_KEYS, daily_revenue
from tillstar.sources.tables import LOADED_SALES, Table
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import start_stream

_TOTALS_DDL = "total_revenue decimal(28,2), total_units bigint, num_transactions bigint"

LIVE_STORE_DAYS = Table(
    "live_store_days",
    "store_id bigint, sale_date date, num_transactions bigint, revenue decimal(28,2), "
    "overdue_rows bigint, overdue_amount decimal(28,2)",
    dated_by="sale_date",
)
LATE_SALES = Table("overdue_sales", LOADED_SALES.ddl)

LIVE_STORE_MONTHS = Table(
    "live_store_months", f"store_id bigint, month date, {_TOTALS_DDL}", dated_by="month"
)
LIVE_REGIONS = Table(
    "live_regional_performance",
    f"region string, month date, {_TOTALS_DDL}, selling_stores bigint, "
    "avg_revenue_per_store decimal(28,2)",
    dated_by="month",
)

LIVE_PRODUCT_DAYS = Table(
    "live_product_days",
    "product_id bigint, sale_date date, revenue decimal(28,2)",
    dated_by="sale_date",
)
LIVE_TOP_PRODUCTS = Table(
    "live_top_products",
    "period_end date, place int, product_name string, category string, total_revenue decimal(28,2)",
    dated_by="period_end",
)


def start_store_day_totals(
    sales: DataFrame,
    warehouse: Warehouse,
    grace_days: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals per store and day, accepting rows loaded up to ``grace_days`` late.

    Rows loaded after the grace period are counted separately and saved to ``overdue_sales`` for
    replay.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_late = F.datediff(F.col("loaded_at").cast("date"), "sale_date") > grace_days
        amount = F.col("total_amount")
        totals = batch_df.groupBy(*STORE_DAY_KEYS).agg(
            F.count_if(~is_late).alias("num_transactions"),
            sum_or_zero(F.when(~is_late, amount)).alias("revenue"),
            F.count_if(is_late).alias("overdue_rows"),
            sum_or_zero(F.when(is_late, amount)).alias("overdue_amount"),
        )
        merge_totals(txn, LIVE_STORE_DAYS, STORE_DAY_KEYS, totals)
        txn.append(LATE_SALES, batch_df.filter(is_late))

    valid_sales = sales.dropna(subset=list(STORE_DAY_KEYS))
    return start_stream(
        "store_day_totals", valid_sales, warehouse, process_batch, every
    )


def start_regional_performance(
    sales: DataFrame, stores: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly regional report, using per-store totals to keep store counts exact."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        totals = sales_totals(batch_df, "store_id", month_start("sale_date"))
        changed_periods = merge_totals(
            txn, LIVE_STORE_MONTHS, ("store_id", "month"), totals
        )
        store_months = txn.read_periods(LIVE_STORE_MONTHS, changed_periods).join(
            stores, "store_id"
        )
        report = roll_up_stores(store_months, "region", "month")
        txn.replace_periods(LIVE_REGIONS, changed_periods, report)

    valid_sales = sales.dropna(subset="sale_date").select(
        *STORE_DAY_KEYS, "units_sold", "total_amount"
    )
    return start_stream(
        "regional_performance", valid_sales, warehouse, process_batch, every
    )


def start_top_products(
    sales: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    n: int = 10,
    window_days: int = DAYS_PER_WEEK,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``n`` products by revenue per sliding window of ``window_days`` days."""
    lookback_days = window_days - 1

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_totals = daily_revenue(batch_df, ["product_id"])
        changed_periods = merge_totals(
            txn, LIVE_PRODUCT_DAYS, ("product_id", "sale_date"), daily_totals
        )
        stale_periods = txn.grain.around(changed_periods, after=lookback_days)
        window_ends = F.sequence("sale_date", F.date_add("sale_date", lookback_days))
        totals = (
            txn.read_periods(
                LIVE_PRODUCT_DAYS, txn.grain.around(stale_periods, before=lookback_days)
            )
            .join(products, "product_id")
            .withColumn("period_end", F.explode(window_ends))
            .groupBy("period_end", *PRODUCT_LABEL_COLUMNS)
            .agg(sum_amounts("revenue").alias("total_revenue"))
        )
        txn.replace_periods(
            LIVE_TOP_PRODUCTS,
            stale_periods,
            top_products_per_group(totals, ["period_end"], n),
        )

    valid_sales = sales.select("product_id", "sale_date", "total_amount").dropna()
    return start_stream("top_products", valid_sales, warehouse, process_batch, every)

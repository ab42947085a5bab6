"""Drill-downs, rankings and trends that go beyond the four dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, date_literal, month_start
from tillstar.functions.money import (
    TOTAL_TYPE,
    growth_rate,
    ratio,
    sum_amounts,
    sum_or_zero,
)
from tillstar.operators.ordering import running_totals
from tillstar.operators.reports import (
    PRODUCT_LABEL_COLUMNS,
    top_products_per_group,
    roll_up_stores,
    sales_totals,
    rollup_aggregates,
)
from tillstar.operators.series import daily_revenue, densify_daily_revenue

MONTHS_PER_YEAR = 12


def sales_cube(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales for every combination of region, category and month, including subtotals.

    The ``by_*`` flags distinguish subtotals from null dimension values. Category and month are
    rolled up within each store first. Each store belongs to one region, so a row count then gives
    the exact number of selling stores without a distinct count over the sales.
    """
    base_totals = sales_totals(
        sales.join(products, "product_id", "left"),
        "store_id",
        "category",
        month_start("sale_date"),
    )
    grouping_sets = [("category", "month"), ("category",), ("month",), ()]
    store_totals = base_totals.groupingSets(
        [("store_id", *keys) for keys in grouping_sets], "store_id", "category", "month"
    ).agg(
        *rollup_aggregates(),
        (F.grouping("category") == 0).alias("by_category"),
        (F.grouping("month") == 0).alias("by_month"),
    )
    totals_with_region = (
        store_totals.join(stores, "store_id", "left")
        .withColumn("by_region", F.explode(F.lit([True, False])))
        .withColumn("region", F.when(F.col("by_region"), F.col("region")))
    )
    return roll_up_stores(
        totals_with_region,
        "by_region",
        "by_category",
        "by_month",
        "region",
        "category",
        "month",
    )


def monthly_growth(sales: DataFrame, products: DataFrame, days: DateRange) -> DataFrame:
    """Return revenue, growth and year-to-date revenue per category for every month in a range."""
    monthly_sales = (
        sales_totals(
            sales.filter(days.holds("sale_date")),
            "product_id",
            month_start("sale_date"),
        )
        .join(products, "product_id")
        .select("category", "month", "total_revenue")
    )
    months = F.sequence(
        date_literal(days.first.replace(day=1)),
        date_literal(days.last),
        F.expr("interval 1 month"),
    )
    month_spine = (
        products.select("category").distinct().withColumn("month", F.explode(months))
    )
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    revenue = F.col("revenue")
    return (
        monthly_sales.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("category", "month")
        .agg(sum_or_zero("total_revenue").alias("revenue"))
        .withColumns(
            {
                "mom_change": growth_rate(
                    revenue, F.lag(revenue).over(category_window)
                ),
                "yoy_change": growth_rate(
                    revenue, F.lag(revenue, MONTHS_PER_YEAR).over(category_window)
                ),
                "ytd_revenue": F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE),
            }
        )
    )


def same_store_growth(
    sales: DataFrame, stores: DataFrame, min_days: int = 15
) -> DataFrame:
    """Compute year-on-year growth per region and month, excluding store openings and closures.

    A store is comparable if it traded on at least ``min_days`` days of that month in both years.
    """
    same_month_window = Window.partitionBy("store_id", F.month("month")).orderBy(
        "month"
    )
    return (
        daily_revenue(sales)
        .groupBy("store_id", month_start("sale_date"))
        .agg(
            F.count("*").alias("trading_days"), sum_or_zero("revenue").alias("revenue")
        )
        .filter(F.col("trading_days") >= min_days)
        .withColumn(
            "prior", F.lag(F.struct("month", "revenue")).over(same_month_window)
        )
        .filter(F.add_months("prior.month", MONTHS_PER_YEAR) == F.col("month"))
        .join(stores, "store_id")
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("comparable_stores"),
            sum_amounts("revenue").alias("revenue"),
            sum_amounts("prior.revenue").alias("prior_revenue"),
        )
        .withColumn("growth", growth_rate(F.col("revenue"), F.col("prior_revenue")))
    )


def top_products_per_store(
    sales: DataFrame, stores: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue per store, ignoring rows with a null amount."""
    product_sales = sales.filter(F.col("total_amount").isNotNull()).join(
        products, "product_id"
    )
    top_n = top_products_per_group(
        sales_totals(product_sales, "store_id", *PRODUCT_LABEL_COLUMNS), ["store_id"], n
    )
    return top_n.join(stores.select("store_id"), "store_id").select(
        "store_id", "place", *PRODUCT_LABEL_COLUMNS, "total_revenue", "total_units"
    )


def store_league_table(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's monthly rank, revenue share and rank change within its region."""
    store_months = (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", month_start("sale_date"))
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .join(stores.select("store_id", "region"), "store_id")
    )
    ranked = running_totals(
        store_months,
        order_by=[F.desc("revenue")],
        measures={"stores": F.lit(1), "revenue": F.col("revenue")},
        group_by=["region", "month"],
    ).select(
        "store_id",
        "month",
        "region",
        "revenue",
        (F.col("stores_before") + 1).cast("int").alias("region_rank"),
        ratio(F.col("revenue"), F.col("revenue_overall")).alias("region_share"),
    )
    store_window = Window.partitionBy("store_id").orderBy("month")
    traded_last_month = F.lag("month").over(store_window) == F.add_months("month", -1)
    rank_change = F.lag("region_rank").over(store_window) - F.col("region_rank")
    return ranked.withColumn("places_gained", F.when(traded_last_month, rank_change))


def rolling_store_revenue(
    sales: DataFrame, stores: DataFrame, days: DateRange
) -> DataFrame:
    """Return revenue per store for every day in a range, with trailing 7-day and 28-day totals."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    cumulative_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def trailing_sum(cumulative_col: str, num_days: int) -> Column:
        return F.col(cumulative_col) - F.lag(cumulative_col, num_days, 0).over(
            store_window
        )

    return (
        densify_daily_revenue(daily_revenue(sales), stores, days.widened(before=27))
        .withColumns(
            {
                "revenue_so_far": F.sum("revenue").over(cumulative_window),
                "days_so_far": F.count_if("traded").over(cumulative_window),
            }
        )
        .select(
            "store_id",
            "sale_date",
            "revenue",
            trailing_sum("revenue_so_far", 7).cast(TOTAL_TYPE).alias("revenue_7d"),
            trailing_sum("revenue_so_far", 28).cast(TOTAL_TYPE).alias("revenue_28d"),
            trailing_sum("days_so_far", 28).cast("int").alias("trading_days_28d"),
        )
        .filter(days.holds("sale_date"))
    )

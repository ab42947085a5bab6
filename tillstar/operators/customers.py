"""Customer analytics: segments, ABC revenue classes and cohort retention.

Sales are aggregated per customer before joining the customer dimension, so a house account with a
large share of all rows does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import per_head, ratio, sum_amounts
from tillstar.operators.ordering import running_totals
from tillstar.operators.reports import sales_totals, rollup_aggregates


def segment_performance(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute totals, distinct buyers and revenue per buyer for each segment and category."""
    return (
        sales_totals(sales.join(products, "product_id"), "customer_id", "category")
        .join(customers, "customer_id")
        .groupBy("customer_segment", "category")
        .agg(*rollup_aggregates(), F.count("*").alias("buyers"))
        .withColumn(
            "revenue_per_buyer", per_head(F.col("total_revenue"), F.col("buyers"))
        )
    )


def customer_revenue_classes(
    sales: DataFrame, customers: DataFrame, class_a_pct: int = 80, class_b_pct: int = 95
) -> DataFrame:
    """Rank customers with positive revenue and classify them as A, B or C.

    A customer is in class A if higher-ranked customers account for less than ``class_a_pct`` of
    total revenue, and otherwise in class B if they account for less than ``class_b_pct``.
    """
    buyers = (
        sales.groupBy("customer_id")
        .agg(sum_amounts("total_amount").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .join(customers.select("customer_id"), "customer_id")
    )
    preceding_revenue = F.col("revenue_before")
    total_revenue = F.col("revenue_overall")
    return running_totals(
        buyers,
        order_by=[F.desc("revenue"), "customer_id"],
        measures={"buyers": F.lit(1), "revenue": F.col("revenue")},
    ).select(
        "customer_id",
        "revenue",
        (F.col("buyers_before") + 1).alias("place"),
        ratio(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue * 100 < total_revenue * class_a_pct, "A")
        .when(preceding_revenue * 100 < total_revenue * class_b_pct, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def customer_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by month of first purchase."""
    active_months = (
        sales.filter(F.col("sale_date").isNotNull() & (F.col("total_amount") > 0))
        .groupBy("customer_id", month_start("sale_date"))
        .agg(sum_amounts("total_amount").alias("revenue"))
        .join(customers.select("customer_id"), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            sum_amounts("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )

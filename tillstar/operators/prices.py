"""List price history (SCD Type 2) and sales totals per price period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.dimensions import valid_entries
from tillstar.operators.reports import PRODUCT_LABEL_COLUMNS, sales_totals


def price_periods(feed: DataFrame) -> DataFrame:
    """Build ``valid_from, valid_to, unit_price`` per name and category from a catalogue feed.

    The latest valid entry of each day sets that day's price, even if it arrived late, and starts a
    new period if the price changed. The current period is open-ended. Entries are deduplicated to
    one row per name, category and day before the window sort.
    """
    latest_price = F.max(F.struct("changed_at", "change_id", "unit_price")).unit_price
    product_window = Window.partitionBy(*PRODUCT_LABEL_COLUMNS).orderBy("valid_from")
    valid_to = F.date_sub(F.lead("valid_from").over(product_window), 1).alias(
        "valid_to"
    )
    return (
        valid_entries(feed)
        .groupBy(
            *PRODUCT_LABEL_COLUMNS, F.col("changed_at").cast("date").alias("valid_from")
        )
        .agg(latest_price.alias("unit_price"))
        .withColumn("previous", F.lag("unit_price").over(product_window))
        .filter(~F.col("unit_price").eqNullSafe(F.col("previous")))
        .select(*PRODUCT_LABEL_COLUMNS, "valid_from", valid_to, "unit_price")
    )


def sales_per_price(
    periods: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each period's transactions, units and revenue, which are 0 if it had no sales.

    Periods are unioned with daily totals and forward-filled per product name and category. This
    avoids a range join that would compare each day with every period of its product.
    """
    named_products = products.dropna(subset="product_name")
    product_sales = sales.dropna(subset="sale_date").join(named_products, "product_id")
    period = F.struct("valid_from", "valid_to", "unit_price").alias("period")
    period_starts = periods.select(
        *PRODUCT_LABEL_COLUMNS, F.col("valid_from").alias("sale_date"), period
    )
    product_window = Window.partitionBy(*PRODUCT_LABEL_COLUMNS).orderBy(
        "sale_date", F.isnull("period")
    )
    return (
        sales_totals(product_sales, *PRODUCT_LABEL_COLUMNS, "sale_date")
        .unionByName(period_starts, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(product_window))
        .dropna(subset="period")
        .groupBy(
            *PRODUCT_LABEL_COLUMNS,
            "period.valid_from",
            "period.valid_to",
            "period.unit_price",
        )
        .agg(
            F.coalesce(F.sum("num_transactions"), F.lit(0)).alias("num_transactions"),
            F.coalesce(F.sum("total_units"), F.lit(0)).alias("total_units"),
            sum_or_zero("total_revenue").alias("total_revenue"),
        )
    )

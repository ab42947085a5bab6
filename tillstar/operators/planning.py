"""Revenue planning and backtests of the planning rules against historical sales."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange, month_start
from tillstar.functions.money import (
    TOTAL_TYPE,
    ratio,
    sum_amounts,
    sum_or_zero,
    multiply_units,
)
from tillstar.functions.retail_calendar import CALENDAR_TAG_COLUMNS
from tillstar.operators.enrichment import (
    demand_band,
    with_retail_calendar,
    with_revenue_cap_band,
    with_multiplier,
)
from tillstar.operators.partitioning import (
    repartition_by_keys,
    get_parallelism,
    splittable_join,
)
from tillstar.operators.rules import LOWEST_PRICE_SHARE
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.sources.scratch import materialize

_TILES_PER_TASK = 8


def planning_grid(stores: DataFrame, products: DataFrame, days: DateRange) -> DataFrame:
    """Return one row for every combination of date, store and product.

    The cross join is split into square tiles: each store and product is hashed to a bucket and
    replicated to that bucket's tiles. This distributes the work across the cluster, and neither
    dimension has to fit in one task.
    """
    num_buckets = math.ceil(
        math.sqrt(_TILES_PER_TASK * get_parallelism(stores.sparkSession))
    )
    tile_keys = ["store_band", "product_band"]

    def replicate_to_tiles(
        dimension: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = F.pmod(F.hash(key), num_buckets).alias(bucket_col)
        replicas = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
            replica_col
        )
        return repartition_by_keys(dimension.select(key, bucket, replicas), *tile_keys)

    tiled_products = replicate_to_tiles(
        products, "product_id", "product_band", "store_band"
    )
    return (
        replicate_to_tiles(stores, "store_id", "store_band", "product_band")
        .join(tiled_products.hint("shuffle_hash"), tile_keys)
        .select(days.each_day().alias("sale_date"), "store_id", "product_id")
    )


def store_revenue_plan(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    product_mix: DataFrame,
    days: DateRange,
) -> DataFrame:
    """Return low and high estimates of units and revenue per store and ``plan_date``.

    Each store is assumed to sell the products it sold a week earlier. The estimates use the lower
    and upper bounds of the demand band and price range, with revenue limited by the corresponding
    bound of the daily revenue cap.
    """
    assortment = (
        sales.filter(days.shifted(-DAYS_PER_WEEK).holds("sale_date"))
        .select(
            "store_id",
            "product_id",
            F.date_add("sale_date", DAYS_PER_WEEK).alias("plan_date"),
        )
        .distinct()
        .join(products.filter(F.col("unit_price").isNotNull()), "product_id")
    )
    low, high = (F.greatest(units, F.lit(0)) for units in _mix_adjusted_band())
    expected_sales = (
        demand_band(with_multiplier(assortment, product_mix), rules, "plan_date")
        .groupBy("store_id", "plan_date")
        .agg(
            F.count("*").alias("num_products"),
            F.sum(low).alias("low_units"),
            F.sum(high).alias("high_units"),
            (sum_amounts(low * F.col("unit_price")) * LOWEST_PRICE_SHARE).alias(
                "low_value"
            ),
            sum_amounts(high * F.col("unit_price")).alias("high_value"),
        )
    )

    def cap_revenue(value_col: str, cap_col: str) -> Column:
        return F.round(
            F.least(F.coalesce(value_col, F.lit(0)), F.col(cap_col)), 2
        ).cast(TOTAL_TYPE)

    store_days = stores.select("store_id", days.each_day().alias("plan_date"))
    count_cols = ("num_products", "low_units", "high_units")
    return (
        with_revenue_cap_band(store_days, "plan_date")
        .join(expected_sales, ["store_id", "plan_date"], "left")
        .select(
            "store_id",
            "plan_date",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
            cap_revenue("low_value", "min_cap").alias("low_revenue"),
            cap_revenue("high_value", "max_cap").alias("high_revenue"),
        )
    )


def demand_band_compliance(
    sales: DataFrame, products: DataFrame, rules: DataFrame, product_mix: DataFrame
) -> DataFrame:
    """Count the sales below, within and above their demand band per category and month."""
    units = F.col("units_sold")
    valid_sales = sales.filter(F.col("sale_date").isNotNull() & (units > 0))
    low, high = _mix_adjusted_band()
    return (
        demand_band(
            with_multiplier(valid_sales.join(products, "product_id"), product_mix),
            rules,
        )
        .select("category", month_start("sale_date"), units < low, units > high)
        .toDF("category", "month", "below", "above")
        .groupBy("category", "month")
        .agg(
            F.count_if("below").alias("rows_below"),
            F.count_if(~F.col("below") & ~F.col("above")).alias("rows_within"),
            F.count_if(~F.col("below") & F.col("above")).alias("rows_above"),
        )
    )


def calendar_uplift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the uplift in revenue per trading store-day by category and calendar tags.

    The ``uplift`` is 1 on baseline days: Monday to Thursday, normal season, no festival.
    """
    product_sales = sales.dropna(subset=list(STORE_DAY_KEYS)).join(
        products, "product_id"
    )
    # One scan gives both the trading store-days and the daily revenue of each category.
    daily_totals = product_sales.groupingSets(
        [STORE_DAY_KEYS, ("category", "sale_date")], *STORE_DAY_KEYS, "category"
    ).agg(
        (F.grouping("category") == 1).alias("of_stores"),
        sum_amounts("total_amount").alias("revenue"),
    )
    totals = materialize(
        with_retail_calendar(daily_totals)
        .groupBy("of_stores", "category", *CALENDAR_TAG_COLUMNS)
        .agg(F.count("*").alias("store_days"), sum_or_zero("revenue").alias("revenue"))
    )
    store_days = totals.filter("of_stores").select(*CALENDAR_TAG_COLUMNS, "store_days")
    is_baseline_day = (
        (F.col("day_type") == "weekday")
        & (F.col("season") == "normal")
        & ~F.col("is_festival")
    )
    revenue_per_store_day = F.col("revenue").cast("double") / F.col("store_days")
    baseline = F.max(
        F.when(is_baseline_day & (F.col("revenue") > 0), revenue_per_store_day)
    )
    return (
        totals.filter(~F.col("of_stores"))
        .drop("store_days")
        # Safe to broadcast: the three calendar tags have only 18 combinations.
        .join(F.broadcast(store_days), list(CALENDAR_TAG_COLUMNS))
        .select(
            "category", "day_type", "season", "is_festival", "store_days", "revenue"
        )
        .withColumn(
            "uplift",
            revenue_per_store_day / baseline.over(Window.partitionBy("category")),
        )
    )


def price_realisation(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare revenue to list value per product and month, and count sales priced out of range."""
    amount = F.col("total_amount")
    list_value = F.col("list_value")
    return (
        sales.dropna(subset=["sale_date", "total_amount"])
        .filter(F.col("units_sold") > 0)
        .transform(
            splittable_join, products.filter(F.col("unit_price") > 0), ["product_id"]
        )
        .withColumn("list_value", F.col("units_sold") * F.col("unit_price"))
        .groupBy("product_id", month_start("sale_date"))
        .agg(
            sum_amounts(list_value).alias("list_value"),
            sum_amounts(amount).alias("revenue"),
            ratio(sum_amounts(amount), sum_amounts(list_value)).alias("realised_share"),
            F.count_if(amount < list_value * LOWEST_PRICE_SHARE).alias("rows_under"),
            F.count_if(amount > list_value).alias("rows_over"),
        )
    )


def _mix_adjusted_band() -> tuple[Column, Column]:
    """Return the demand band scaled by product mix. Like units sold, it is truncated twice."""
    multiplier = F.col("multiplier")
    return multiply_units(F.col("min_units"), multiplier), multiply_units(
        F.col("max_units"), multiplier
    )

"""Derive sales from demand lines: validation, product mix, pricing and daily caps in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE, sum_or_zero
from tillstar.operators.capping import Cap, cap_daily_revenue
from tillstar.operators.enrichment import apply_product_mix, line_amount, with_product
from tillstar.operators.reports import sales_totals
from tillstar.operators.series import STORE_DAY_KEYS, of_known_stores
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import SALES


def validate_demand(
    demand: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``product_name``, ``unit_price`` and a rejection ``reason`` (null for valid lines).

    Customers are not validated, because a sale to an unknown customer is still valid.
    """
    reason = (
        F.when(F.col("sale_date").isNull(), "null_sale_date")
        .when(F.col("base_units").isNull(), "null_base_units")
        .when(F.col("price_factor").isNull(), "null_price_factor")
        .when(F.col("known_store").isNull(), "unknown_store")
        .when(F.col("unit_price").isNull(), "no_priced_product")
    )
    known_stores = stores.select("store_id", F.lit(True).alias("known_store"))
    priced = with_product(demand, products, "product_name", "unit_price")
    return priced.join(known_stores, "store_id", "left").select(
        *priced.columns, reason.alias("reason")
    )


def rejected_demand(validated: DataFrame) -> DataFrame:
    """Return the demand lines that failed validation."""
    return validated.filter(F.col("reason").isNotNull()).drop(
        "product_name", "unit_price"
    )


def derive_sales(validated: DataFrame, mix: DataFrame, cap: Cap) -> DataFrame:
    """Convert valid demand lines to sales. Amounts are not rounded until after capping."""
    mix_adjusted = apply_product_mix(validated.filter(F.col("reason").isNull()), mix)
    priced = mix_adjusted.withColumn("total_amount", line_amount("units_sold"))
    return cap_daily_revenue(priced.select("demand_id", *SALES.columns), cap).drop(
        "was_capped"
    )


def plan_vs_actual(
    planned: DataFrame, sales: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare planned and actual sales per store-day, for the dates present in the plan."""
    plan = materialize(sales_totals(planned, *STORE_DAY_KEYS))
    # Safe to broadcast: at most one row per calendar day.
    planned_days = F.broadcast(plan.select("sale_date").distinct())
    actual = sales_totals(
        sales.join(planned_days, "sale_date", "left_semi"), *STORE_DAY_KEYS
    )
    is_plan = F.col("is_plan")
    revenue = F.col("total_revenue")
    units = F.col("total_units")
    return (
        plan.withColumn("is_plan", F.lit(True))
        .unionByName(
            of_known_stores(actual, stores).withColumn("is_plan", F.lit(False))
        )
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            sum_or_zero(F.when(is_plan, revenue)).alias("planned_revenue"),
            sum_or_zero(F.when(~is_plan, revenue)).alias("actual_revenue"),
            F.coalesce(F.sum(F.when(is_plan, units)), F.lit(0)).alias("planned_units"),
            F.coalesce(F.sum(F.when(~is_plan, units)), F.lit(0)).alias("actual_units"),
            sum_or_zero(
                F.when(is_plan, -revenue).otherwise(revenue).cast(TOTAL_TYPE)
            ).alias("difference"),
            F.when(F.bool_and(is_plan), "plan_only")
            .when(F.bool_or(is_plan), "both")
            .otherwise("actual_only")
            .alias("presence"),
        )
    )

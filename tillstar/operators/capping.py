"""Daily revenue caps: prorate a store-day's lines when their total exceeds the cap.

A window over the store-day would shuffle every line and put a high-volume store-day into one task.
Instead, only totals are shuffled. The few groups over their cap are materialized and joined back,
with a broadcast join if they are small, and otherwise with a join whose skewed keys Spark can split.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import (
    AMOUNT_TYPE,
    prorate_amount,
    prorate_units,
    sum_amounts,
    sum_or_zero,
)
from tillstar.operators.enrichment import with_revenue_cap_band
from tillstar.operators.partitioning import splittable_join
from tillstar.operators.series import STORE_DAY_KEYS, daily_revenue
from tillstar.sources.scratch import materialize

Cap = DataFrame | Column | Decimal | int


def cap_daily_revenue(
    lines: DataFrame, cap: Cap, keys: Sequence[str] = STORE_DAY_KEYS
) -> DataFrame:
    """Scale down ``total_amount`` and ``units_sold`` of groups over their cap; add ``was_capped``.

    ``cap`` is a DataFrame of the keys and ``revenue_cap``, a column that is constant within a
    group, or a single amount for all groups. Groups with a missing or null cap are not capped.
    A capped line keeps at least one unit. Input amounts may have up to six decimal places. Each is
    rounded to the cent as the last step, so a capped total may be off by half a cent per line.
    """
    was_capped = F.col("_cap").isNotNull()
    uncapped_amount = F.round("total_amount", 2).cast(AMOUNT_TYPE)
    return (
        splittable_join(lines, _groups_over_cap(lines, cap, keys), keys, "left")
        .withColumns(
            {
                "units_sold": F.when(was_capped, _capped_units()).otherwise(
                    F.col("units_sold")
                ),
                "total_amount": F.when(was_capped, _capped_amount()).otherwise(
                    uncapped_amount
                ),
            }
        )
        .select(*lines.columns, was_capped.alias("was_capped"))
    )


def cap_impact(
    sales: DataFrame, cap: Cap, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the capped lines' revenue and units before and after capping, per region and category."""
    per_store_day = (
        splittable_join(
            sales, _groups_over_cap(sales, cap, STORE_DAY_KEYS), STORE_DAY_KEYS
        )
        .join(products, "product_id", "left")
        .groupBy(*STORE_DAY_KEYS, "category")
        .agg(
            sum_or_zero("total_amount").alias("revenue_before"),
            sum_or_zero(_capped_amount()).alias("revenue_after"),
            F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_before"),
            F.coalesce(F.sum(_capped_units()), F.lit(0)).alias("units_after"),
        )
    )
    return (
        per_store_day.join(stores, "store_id", "left")
        .groupBy("region", "category")
        .agg(
            F.count("*").alias("capped_store_days"),
            *(
                sum_amounts(name).alias(name)
                for name in ("revenue_before", "revenue_after")
            ),
            *(F.sum(name).alias(name) for name in ("units_before", "units_after")),
        )
    )


def classify_revenue_by_cap_band(sales: DataFrame) -> DataFrame:
    """Classify each store-day's revenue as ``below``, ``within`` or ``above`` its cap band."""
    revenue = F.col("revenue")
    return with_revenue_cap_band(
        daily_revenue(sales.dropna(subset="store_id"))
    ).withColumn(
        "standing",
        F.when(revenue < F.col("min_cap"), "below")
        .when(revenue > F.col("max_cap"), "above")
        .when(revenue.isNotNull(), "within"),
    )


def _groups_over_cap(lines: DataFrame, cap: Cap, keys: Sequence[str]) -> DataFrame:
    groups = lines.groupBy(*keys)
    total = F.sum("total_amount").alias("_total")
    if isinstance(cap, DataFrame):
        caps = cap.select(*keys, F.col("revenue_cap").alias("_cap"))
        totals = groups.agg(total).join(caps, list(keys))
    else:
        totals = groups.agg(total, F.min(F.lit(cap).cast(AMOUNT_TYPE)).alias("_cap"))
    return materialize(
        totals.filter((F.col("_total") > F.col("_cap")) & (F.col("_total") > 0))
    )


def _capped_amount() -> Column:
    return prorate_amount(F.col("total_amount"), F.col("_cap"), F.col("_total"))


def _capped_units() -> Column:
    units = F.col("units_sold")
    scaled = prorate_units(units, F.col("_cap"), F.col("_total"))
    return F.when(units.isNotNull(), F.greatest(scaled, F.lit(1))).cast("int")

"""Regressions of units sold on calendar features and on price.

Both reduce sales to sufficient statistics in one aggregation, so data skew across categories or
products does not affect the cost of the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.retail_calendar import CALENDAR_TAG_COLUMNS
from tillstar.operators.enrichment import with_retail_calendar
from tillstar.operators.partitioning import splittable_join


def fit_demand_uplifts(
    sales: DataFrame, products: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit ``base_units`` per line item and weekend, festival and season factors per category.

    Uses a ridge regression of log units on four binary flags. The L2 ``penalty`` makes the solution
    unique and gives any constant flag a factor of 1.
    """
    if not penalty > 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    flags = {
        "weekend": F.col("day_type") == "weekend",
        "festival": F.col("is_festival"),
        "summer": F.col("season") == "summer",
        "winter": F.col("season") == "winter",
    }
    daily_stats = (
        sales.filter(F.col("sale_date").isNotNull() & (F.col("units_sold") > 0))
        .join(products, "product_id")
        .groupBy("category", "sale_date")
        .agg(F.count("*").alias("n"), F.sum(F.log("units_sold")).alias("y"))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    # Build the normal equations on centred flags so that the intercept is not penalized.
    counts = {name: sum_if("n", flag) for name, flag in flags.items()}
    flag_means = {name: counts[name] / F.sum("n") for name in flags}
    equations = {
        f"{a}_y": sum_if("y", flags[a]) - flag_means[a] * F.sum("y") for a in flags
    }
    for a, b in combinations_with_replacement(flags, 2):
        gram_entry = sum_if("n", flags[a] & flags[b]) - flag_means[a] * counts[b]
        equations[f"{a}_{b}"] = gram_entry + penalty if a == b else gram_entry
    systems = (
        with_retail_calendar(daily_stats)
        .groupBy("category")
        .agg(
            F.sum("n").alias("num_rows"),
            (F.sum("y") / F.sum("n")).alias("mean"),
            *(value.alias(f"{name}_share") for name, value in flag_means.items()),
            *(value.alias(name) for name, value in equations.items()),
        )
    )
    intercept = F.col("mean") - sum(
        F.col(f"{name}_share") * F.col(name) for name in flags
    )
    return _solve_linear_systems(systems, list(flags)).select(
        "category",
        "num_rows",
        F.exp(intercept).alias("base_units"),
        *(F.exp(name).alias(f"{name}_factor") for name in flags),
    )


def _solve_linear_systems(systems: DataFrame, unknowns: Sequence[str]) -> DataFrame:
    """Solve one positive definite system per row by Gaussian elimination.

    Reads the upper triangle from the ``<row>_<column>`` columns and the right-hand side from
    ``<row>_y``, and adds one column per unknown.
    """
    if not unknowns:
        return systems
    pivot, *remaining = unknowns
    pivot_row = {name: F.col(f"{pivot}_{name}") for name in (*unknowns, "y")}
    reduced = {
        f"{a}_{b}": F.col(f"{a}_{b}") - pivot_row[a] / pivot_row[pivot] * pivot_row[b]
        for i, a in enumerate(remaining)
        for b in (*remaining[i:], "y")
    }
    solved_terms = sum(pivot_row[name] * F.col(name) for name in remaining)
    return _solve_linear_systems(systems.withColumns(reduced), remaining).withColumn(
        pivot, (pivot_row["y"] - solved_terms) / pivot_row[pivot]
    )


def price_elasticity(
    sales: DataFrame,
    products: DataFrame,
    min_rows: int = 30,
    min_variation: float = 0.001,
) -> DataFrame:
    """Regress log units on log realised price per product, with calendar tag fixed effects.

    Sales above list price are excluded as data entry errors. ``elasticity`` is null if there are
    fewer than ``min_rows`` rows or the log price's sum of squares is below ``min_variation``.
    """
    units = F.col("units_sold")
    amount = F.col("total_amount")
    y = F.log(units)
    x = F.log(amount.cast("double") / units)
    valid_sales = (
        sales.filter(F.col("sale_date").isNotNull() & (units > 0) & (amount > 0))
        .transform(splittable_join, products, ["product_id"])
        .filter(amount <= units * F.col("unit_price"))
    )
    slope = F.sum("sxy") / F.sum("sxx")
    is_estimable = (F.sum("n") >= min_rows) & (F.sum("sxx") >= min_variation)
    elasticity = F.col("elasticity")
    return (
        with_retail_calendar(valid_sales)
        .groupBy("product_id", *CALENDAR_TAG_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("num_rows"),
            F.when(is_estimable, slope).alias("elasticity"),
        )
        .withColumn(
            "elasticity", F.when(F.abs(elasticity) < 1e-6, 0.0).otherwise(elasticity)
        )
    )

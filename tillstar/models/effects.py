"""Multiplicative store and chain-wide day effects, estimated by iterative proportional fitting.

Only the day factors (one value per calendar day) are held on the driver. Each iteration derives the
store factors from them on the cluster and sums those by day. Anderson acceleration (Walker and Ni,
2011) keeps convergence fast even when stores have few trading days in common.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal
from tillstar.operators.series import STORE_DAY_KEYS, store_day_totals
from tillstar.sources.scratch import materialize


def store_and_day_effects(
    sales: DataFrame,
    stores: DataFrame,
    tolerance: float = 1e-12,
    max_passes: int = 1000,
) -> DataFrame:
    """Compute ``expected`` revenue and ``performance`` for each store-day with positive revenue.

    Expected revenue is a store factor times a day factor. It sums to actual revenue for every store
    and, within the relative ``tolerance``, for every day.
    """
    store_days = materialize(
        store_day_totals(sales, stores)
        .filter(F.col("revenue") > 0)
        .withColumn("day", F.unix_date("sale_date"))
    )
    revenue = F.sum("revenue").cast("double").alias("revenue")
    daily_totals = sorted(store_days.groupBy("day").agg(revenue).collect())
    day_index = sales.sparkSession.range(1).select(
        F.posexplode(array_literal([row.day for row in daily_totals], "int")).alias(
            "slot", "day"
        )
    )
    # Safe to broadcast: one row per calendar day.
    store_days = store_days.join(F.broadcast(day_index), "day")
    # Group stores with identical trading days so each iteration reads one row per pattern.
    patterns = materialize(
        store_days.groupBy("store_id")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"), revenue)
        .groupBy("slots")
        .agg(revenue)
    )
    log_revenue = np.log([row.revenue for row in daily_totals])
    log_factors = _solve_fixed_point(
        lambda x: log_revenue - np.log(_sum_store_factors_by_day(patterns, np.exp(x))),
        start=log_revenue,
        tolerance=tolerance,
        max_passes=max_passes,
    )

    store_window = Window.partitionBy("store_id")
    store_factor = F.sum("revenue").over(store_window) / F.sum("day_factor").over(
        store_window
    )
    return (
        store_days.withColumn(
            "day_factor", F.get(array_literal(np.exp(log_factors), "double"), "slot")
        )
        .select(
            *STORE_DAY_KEYS,
            "revenue",
            (store_factor * F.col("day_factor")).alias("expected"),
        )
        .withColumn("performance", F.col("revenue") / F.col("expected"))
    )


def _sum_store_factors_by_day(
    patterns: DataFrame, day_factors: np.ndarray
) -> np.ndarray:
    """Fit each store's factor to its revenue, then sum the factors of the stores open each day."""
    factors = array_literal(day_factors, "double")
    exposure = F.aggregate(
        "slots", F.lit(0.0), lambda acc, index: acc + F.get(factors, index)
    )
    sums = (
        patterns.withColumn("store_factor", F.col("revenue") / exposure)
        .select(F.explode("slots").alias("slot"), "store_factor")
        .groupBy("slot")
        .agg(F.sum("store_factor"))
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _solve_fixed_point(
    update: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    tolerance: float,
    max_passes: int,
    history_size: int = 20,
) -> np.ndarray:
    """Solve ``update(x) = x`` by fixed-point iteration with Anderson acceleration."""
    results = deque(maxlen=history_size)
    residuals = deque(maxlen=history_size)
    estimate = start
    for _ in range(max_passes):
        result = update(estimate)
        residual = result - estimate
        if np.all(np.abs(residual) <= tolerance):
            return result
        if len(residuals) > 1 and not np.linalg.norm(residual) < 2 * np.linalg.norm(
            residuals[-1]
        ):
            # On overshoot, restart from the last good result. A plain step always makes progress.
            estimate = results[-1]
            results.clear()
            residuals.clear()
            continue
        results.append(result)
        residuals.append(residual)
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=None)[0]
        correction = np.diff(results, axis=0).T @ weights
        estimate = result - correction / max(1.0, np.abs(correction).max())
    raise RuntimeError(f"the factors did not settle in {max_passes} passes")

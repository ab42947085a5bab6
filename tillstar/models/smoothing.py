"""An exponentially smoothed weekday baseline, with the smoothing factor tuned per store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.models.selection import select_best_per_store
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import store_day_totals

ALPHAS_PCT = tuple(range(10, 100, 10))


def smoothed_weekday_baseline(
    sales: DataFrame, stores: DataFrame, alphas_pct: Sequence[int] = ALPHAS_PCT
) -> DataFrame:
    """Return the latest smoothed ``level`` for each store and ``weekday`` (1 is Monday).

    Each daily total updates its weekday's level by ``alpha_pct`` percent of the forecast error. A
    grid search selects the alpha with the lowest one-step-ahead squared error for each store.
    """
    totals = F.col("totals")

    def make_state(level: Column, squared_error: Column) -> Column:
        return F.struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(state: Column, total: Column) -> Column:
        error = total - state["level"]
        return make_state(
            state["level"] + F.col("alpha_pct") / 100 * error,
            state["squared_error"] + error * error,
        )

    sorted_totals = F.sort_array(
        F.collect_list(
            F.struct("sale_date", F.col("revenue").cast("double").alias("total"))
        )
    )
    store_alpha_window = Window.partitionBy("store_id", "alpha_pct")
    trials = (
        repartition_by_keys(store_day_totals(sales, stores), "store_id")
        .groupBy("store_id", (F.weekday("sale_date") + 1).alias("weekday"))
        .agg(sorted_totals["total"].alias("totals"))
        .withColumn("alpha_pct", F.explode(F.lit(sorted(set(alphas_pct)))))
        .withColumn(
            "fit", F.aggregate(totals, make_state(totals[0], F.lit(0.0)), update_state)
        )
        .select(
            "store_id",
            "weekday",
            "alpha_pct",
            F.size(totals).alias("days_used"),
            "fit.*",
        )
        .withColumn("loss", F.sum("squared_error").over(store_alpha_window))
    )
    return select_best_per_store(trials, "loss", "alpha_pct").drop(
        "squared_error", "loss"
    )

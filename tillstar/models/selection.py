"""Per-store model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def select_best_per_store(
    trials: DataFrame, loss_col: str, candidate_col: str
) -> DataFrame:
    """Return the rows of the candidate with the lowest loss for each store.

    Losses within the relative ``TIE_TOLERANCE`` count as tied to allow for floating-point noise.
    Ties are broken by the lowest candidate value.
    """
    window = Window.partitionBy("store_id")
    return (
        trials.withColumn(
            "_tied",
            F.col(loss_col) <= F.min(loss_col).over(window) * (1 + TIE_TOLERANCE),
        )
        .withColumn(
            "_best", F.min(F.when(F.col("_tied"), F.col(candidate_col))).over(window)
        )
        .filter(F.col(candidate_col) == F.col("_best"))
        .drop("_tied", "_best")
    )

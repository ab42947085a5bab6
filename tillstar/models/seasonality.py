"""Seasonal factors: typical revenue relative to the store mean, by calendar tag combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.retail_calendar import CALENDAR_TAG_COLUMNS
from tillstar.operators.enrichment import with_retail_calendar


def fit_day_factors(daily: DataFrame) -> DataFrame:
    """Fit one ``factor`` per combination of calendar tags, using days with positive revenue.

    Daily revenue is normalized by the store mean so that large stores do not dominate.
    """
    revenue = F.col("revenue").cast("double")
    return (
        with_retail_calendar(daily.filter(revenue > 0))
        .withColumn(
            "relative", revenue / F.avg(revenue).over(Window.partitionBy("store_id"))
        )
        .groupBy(*CALENDAR_TAG_COLUMNS)
        # Round for reproducibility: floating-point sums depend on task completion order.
        .agg(F.greatest(F.round(F.avg("relative"), 6), F.lit(1e-6)).alias("factor"))
    )


def with_day_factor(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the ``factor`` for each ``sale_date``, defaulting to 1 for unseen tag combinations."""
    # Safe to broadcast: the three tags have only 18 combinations.
    tagged = with_retail_calendar(df).join(
        F.broadcast(factors), list(CALENDAR_TAG_COLUMNS), "left"
    )
    return tagged.select(*df.columns, F.coalesce("factor", F.lit(1.0)).alias("factor"))

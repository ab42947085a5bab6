"""Find days that were never checked, or whose check is stale because of late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange


def check_coverage(
    runs: DataFrame, sales: DataFrame, days: DateRange, weeks: int
) -> DataFrame:
    """For each day in the range, count its runs and the sales loaded after its latest run.

    ``runs`` requires ``run_at`` and ``check_date``. ``late_rows`` covers the day itself, and
    ``late_baseline_rows`` the same weekday in the preceding ``weeks``. Either can change the
    alerts and makes the day ``stale``. A day without a run is ``unchecked``, and all others are
    ``current``. A sale with a null ``loaded_at`` is never considered late.
    """
    run_stats = (
        runs.filter(days.holds("check_date"))
        .groupBy("check_date")
        .agg(F.count("*").alias("num_runs"), F.max("run_at").alias("last_run_at"))
    )
    input_dates = F.array(
        [F.date_sub("check_date", n * DAYS_PER_WEEK) for n in range(weeks + 1)]
    )
    # Safe to broadcast: the row count is bounded by the date range and the lookback.
    check_inputs = F.broadcast(
        run_stats.withColumn("sale_date", F.explode(input_dates))
    )
    is_check_date = F.col("sale_date") == F.col("check_date")
    late_counts = (
        sales.join(check_inputs, "sale_date")
        .filter(F.col("loaded_at") > F.col("last_run_at"))
        .groupBy("check_date")
        .agg(
            F.count_if(is_check_date).alias("late_rows"),
            F.count_if(~is_check_date).alias("late_baseline_rows"),
        )
    )
    status = F.when(F.isnull("num_runs"), "unchecked").when(
        F.isnull("late_rows"), "current"
    )
    return (
        runs.sparkSession.range(1, numPartitions=1)
        .select(days.each_day().alias("check_date"))
        .join(run_stats, "check_date", "left")
        .join(late_counts, "check_date", "left")
        .withColumn("status", status.otherwise("stale"))
        .fillna(0)
    )

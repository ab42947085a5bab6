"""Partitioning and skew helpers for cases that adaptive query execution (AQE) does not handle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import is_local_mode


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, allowing for a cluster that is still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows by ``keys`` into a fixed number of partitions.

    AQE coalesces partitions by size in bytes. That leaves far too few tasks when each row is
    expensive to process, such as a chunk to explode or a series to fold.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with AQE skew handling preserved when the next step groups or joins on the same keys.

    Spark does not split a skewed partition if a downstream step could reuse the join's output
    partitioning. Wrapping the join keys in a no-op expression prevents that reuse.
    """
    return _hide_partitioning(rows.join(other, list(keys), how), keys)


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, preserving AQE skew handling.

    Spark splits a skewed partition only if both sides come directly from a shuffle, so this forces
    an extra shuffle of the totals, which are the smaller side.
    """
    return splittable_join(rows, _hide_partitioning(totals, keys), keys, how)


def _hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumns({key: F.least(key, key) for key in keys})

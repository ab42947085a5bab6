"""Distributed ranks and running totals for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_overall`` for each measure.

    The first sums the measure over the group's rows that sort strictly earlier, the second over
    the whole group. A measure of 1 thus gives ranks, or row numbers where the order has no ties.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    blocks of similar size, running totals are computed per block, and only the block totals are
    combined in one task. Range boundaries are sampled, so the blocks are materialized to keep them
    consistent across both uses.
    """
    blocks = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            # Wrapping the group keys in a struct makes the join below null-safe.
            {"_group": F.struct(F.lit(0), *group_by), "_block": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy("_group", "_block").orderBy(*order_by)
    ties_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)

    block_totals = []
    offset_columns = {}
    local_totals = {}
    global_totals = {}
    for name, measure in measures.items():
        total = F.sum(F.coalesce(measure, F.lit(0)))
        temp_col = f"_{name}"
        block_totals.append(total.alias(temp_col))
        offset_columns[f"{name}_before"] = F.coalesce(
            F.sum(temp_col).over(preceding_blocks), F.lit(0)
        )
        offset_columns[f"{name}_overall"] = F.sum(temp_col).over(group_window)
        local_totals[temp_col] = total.over(block_window) - total.over(ties_window)
        global_totals[f"{name}_before"] = F.col(f"{name}_before") + F.col(temp_col)

    offsets = (
        blocks.groupBy("_group", "_block")
        .agg(*block_totals)
        .withColumns(offset_columns)
    )
    return (
        blocks.withColumns(local_totals)
        .join(offsets.drop(*local_totals), ["_group", "_block"])
        .withColumns(global_totals)
        .drop("_group", "_block", *local_totals)
    )


def assign_keys(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start``. ``order_by`` must uniquely identify each row."""
    ranked = running_totals(df, order_by, {"rows": F.lit(1)})
    return ranked.select((F.col("rows_before") + start).alias(key_col), *df.columns)

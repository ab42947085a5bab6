"""Row-level diffs between two versions of the sales table, which has no primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.checksums import checksum
from tillstar.operators.ordering import running_totals
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import SALES


def diff_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the sales whose row count differs between versions, marked as added or removed.

    Row counts and checksums are compared per day first, using map-side aggregation, and then per
    store-day within mismatched days. Only mismatched store-days are compared row by row.
    """
    is_after = F.col("is_after")
    combined = before.select(*SALES.columns, F.lit(False).alias("is_after")).union(
        after.select(*SALES.columns, F.lit(True))
    )
    combined = combined.filter(
        build_sale_date_filter(_find_mismatched_groups(combined, ["sale_date"]))
    )
    count_delta = F.col("copies_after") - F.col("copies_before")
    return (
        null_safe_filter_join(
            combined,
            materialize(_find_mismatched_groups(combined, STORE_DAY_KEYS)),
            STORE_DAY_KEYS,
            "left_semi",
        )
        .groupBy(*SALES.columns)
        .agg(
            F.count_if(~is_after).alias("copies_before"),
            F.count_if(is_after).alias("copies_after"),
        )
        .filter(count_delta != 0)
        .withColumn("action", F.when(count_delta > 0, "added").otherwise("removed"))
    )


def expand_changes_to_rows(
    stored: DataFrame, changes: DataFrame, chunk_size: int = 100_000
) -> DataFrame:
    """Expand the output of ``diff_sales`` to individual rows, with each row's outcome in ``fate``.

    If a sale's count decreased, its most recently loaded copies are ``removed`` and the rest are
    ``kept``. If its count increased, the new copies are returned as ``added``. Copies are numbered
    and generated in parallel, even for a heavily duplicated sale.
    """
    sale_key = F.struct(*SALES.columns)
    copies_after = F.col("copies_after")
    removals = changes.filter(F.col("action") == "removed").select(
        sale_key.alias("sale"), copies_after
    )
    copies = stored.join(removals, sale_key == F.col("sale")).drop("sale")
    copies_with_id = materialize(
        copies.withColumn("copy", F.monotonically_increasing_id())
    )
    load_order = [*stored.drop(*SALES.columns).columns, "copy"]
    # A sale's copies only need ranking if some of them are kept.
    ranked = running_totals(
        copies_with_id.filter(copies_after > 0),
        load_order,
        {"rows": F.lit(1)},
        SALES.columns,
    )
    outcome = F.when(F.col("rows_before") < copies_after, "kept").otherwise("removed")
    partially_removed = materialize(
        ranked.select(*stored.columns, outcome.alias("fate"))
    )
    fully_removed = copies_with_id.filter(copies_after == 0).select(
        *stored.columns, F.lit("removed")
    )
    added = _expand_added_copies(changes, chunk_size).withColumn("fate", F.lit("added"))
    return partially_removed.union(fully_removed).unionByName(
        added, allowMissingColumns=True
    )


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join with null-safe equality on the join keys."""
    join_key = F.struct(*keys)
    return left.join(
        right.select(join_key.alias("_key")), join_key == F.col("_key"), how
    )


def _find_mismatched_groups(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of groups whose row count or checksum differs between versions."""
    sign = F.when(F.col("is_after"), 1).otherwise(-1)
    deltas = combined.groupBy(*keys).agg(
        F.sum(sign).alias("rows"), checksum(SALES.columns, sign).alias("hashes")
    )
    return deltas.filter((F.col("rows") != 0) | (F.col("hashes") != 0)).select(*keys)


def build_sale_date_filter(days: DataFrame) -> Column:
    """Build a predicate that matches the ``sale_date`` values in ``days``, including null.

    The dates are collected to the driver; their number is bounded by the calendar.
    """
    epoch_days = {
        epoch_day for (epoch_day,) in days.select(F.unix_date("sale_date")).collect()
    }
    dates = [
        F.date_from_unix_date(F.lit(epoch_day))
        for epoch_day in sorted(epoch_days - {None})
    ]
    is_listed = F.col("sale_date").isin(dates)
    return is_listed | F.isnull("sale_date") if None in epoch_days else is_listed


def _expand_added_copies(changes: DataFrame, chunk_size: int) -> DataFrame:
    """Generate one row per added copy of a sale, repartitioning by chunk to avoid skew."""
    copies_after = F.col("copies_after")
    chunk_starts = F.sequence(
        F.col("copies_before") + 1, copies_after, F.lit(chunk_size)
    )
    chunks = changes.filter(F.col("action") == "added").withColumn(
        "start", F.explode(chunk_starts)
    )
    copy_numbers = F.sequence(
        "start", F.least(F.col("start") + chunk_size - 1, copies_after)
    )
    repartitioned = repartition_by_keys(chunks, *SALES.columns, "start")
    return repartitioned.withColumn("copy", F.explode(copy_numbers)).select(
        SALES.columns
    )

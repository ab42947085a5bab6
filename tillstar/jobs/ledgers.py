"""Ledgers and metadata for the stored sales, centralized to keep all jobs consistent."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_amounts
from tillstar.operators.feed import ACCEPTED
from tillstar.operators.partitioning import join_totals
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.sources.periods import Grain
from tillstar.sources.tables import SALES, STORED_SALES, Table
from tillstar.sources.warehouse import Transaction, Snapshot

# Every feed line ingested by any job, used to deduplicate redelivered lines. A redelivered line
# has identical text, so only its date partition needs to be scanned. A line's status is
# ``accepted`` if and only if its sale is currently stored.
FEED_LINES = Table(
    "feed_lines", f"line_id bigint, status string, {SALES.ddl}", "sale_date"
)
SUPERSEDED = "superseded"
SALES_BATCHES = Table(
    "sales_batches",
    "batch_id string, rows_written bigint, amount_written decimal(28,2), rows_stored bigint",
)
DAILY_TOTALS = Table(
    "daily_totals",
    "store_id bigint, sale_date date, revenue decimal(28,2), total_units bigint, "
    "num_transactions bigint",
    dated_by="sale_date",
)
# Files merged into the daily totals, either fully or for rows loaded before ``merged_before``.
MERGED_PARTS = Table(
    "merged_parts", "path string, version string, days string, merged_before string"
)

# Row count and checksum of each appended batch, keyed by batch ID.
FINISHED_BATCHES_KEY = "sales_batch_contents"
# Number of rows removed from each partially deleted batch.
WITHDRAWN_ROWS_KEY = "sales_batch_withdrawals"
# Fingerprint of the feed already merged by an incomplete nightly run.
MERGED_FEED_KEY = "nightly_merged_feed"
_ROW_COUNTS_KEY = "sales_row_counts"


def clear_sales_metadata(txn: Transaction) -> None:
    """Drop all sales ledgers and metadata. Call in the transaction that overwrites the sales."""
    for table in (FEED_LINES, SALES_BATCHES, DAILY_TOTALS, MERGED_PARTS):
        txn.drop(table)
    for key in (
        FINISHED_BATCHES_KEY,
        WITHDRAWN_ROWS_KEY,
        MERGED_FEED_KEY,
        _ROW_COUNTS_KEY,
    ):
        txn.marks.pop(key, None)


def remove_sales_from_ledgers(txn: Transaction, removed: DataFrame) -> None:
    """Remove deleted sales from the ledgers. Call in the transaction that deletes them.

    Their feed lines are treated as never ingested. Their batches are removed from
    ``sales_batches``, and are treated as never appended once all of their rows are deleted.
    """
    lines = removed.dropna(subset="line_id")
    if periods := txn.grain.periods_of(lines, "sale_date"):
        remaining_lines = txn.read_periods(FEED_LINES, periods).join(
            lines, "line_id", "left_anti"
        )
        txn.swap_periods(FEED_LINES, periods, remaining_lines)
        txn.marks.pop(MERGED_FEED_KEY, None)
    if removed_counts := dict(
        removed.dropna(subset="batch_id").groupBy("batch_id").count().collect()
    ):
        batches = txn.read(SALES_BATCHES)
        txn.replace(
            SALES_BATCHES, batches.filter(~F.col("batch_id").isin(*removed_counts))
        )
        finished_batches = txn.marks.get(FINISHED_BATCHES_KEY, {})
        withdrawn_counts = Counter(txn.marks.get(WITHDRAWN_ROWS_KEY)) + Counter(
            removed_counts
        )
        for batch_id in removed_counts.keys() & finished_batches.keys():
            if withdrawn_counts[batch_id] == finished_batches[batch_id][0]:
                del withdrawn_counts[batch_id], finished_batches[batch_id]
        txn.marks[WITHDRAWN_ROWS_KEY] = dict(withdrawn_counts)


def supersede_lines(txn: Transaction, restated_sales: DataFrame) -> None:
    """Mark the given lines accepted and supersede other accepted lines for the same store-days."""
    periods = txn.periods(FEED_LINES)
    if periods := periods and periods & txn.grain.periods_of(
        restated_sales, "sale_date"
    ):
        days = restated_sales.select(
            *STORE_DAY_KEYS, F.lit(True).alias("is_restated")
        ).distinct()
        lines = restated_sales.select("line_id", F.lit(True).alias("is_sent"))
        ledger = txn.read_periods(FEED_LINES, periods)
        flagged = join_totals(ledger, days, STORE_DAY_KEYS, "left").join(
            lines, "line_id", "left"
        )
        is_replaced = F.col("is_restated") & (F.col("status") == ACCEPTED)
        status = F.when(F.col("is_sent"), ACCEPTED).when(is_replaced, SUPERSEDED)
        updated = flagged.withColumn("status", F.coalesce(status, "status"))
        txn.swap_periods(FEED_LINES, periods, updated)


def reconcile_ledgers(snapshot: Snapshot) -> DataFrame:
    """Compare the row counts and amounts recorded in the ledgers with the stored sales.

    Returns one row per ``batch`` (by ID), per month of ``feed`` lines, and per month of ``other``
    sales, which no ledger tracks. A batch shows a shortfall if a restatement replaced some of its
    rows, and has no ledger entry while rows removed by a snapshot sync are still missing.
    """

    def aggregate(df: DataFrame, origin: Column, name: Column) -> DataFrame:
        return df.groupBy(origin, name).agg(F.count("*"), sum_amounts("total_amount"))

    month = Grain.MONTH.period("sale_date")
    origin = F.when(F.isnotnull("batch_id"), "batch").when(
        F.isnotnull("line_id"), "feed"
    )
    sales = snapshot.read(STORED_SALES)
    lines = snapshot.read(FEED_LINES)
    actual = aggregate(sales, origin.otherwise("other"), F.coalesce("batch_id", month))
    batches = (
        snapshot.read(SALES_BATCHES).select(F.lit("batch"), "*").drop("rows_stored")
    )
    expected = aggregate(
        lines.filter(F.col("status") == ACCEPTED), F.lit("feed"), month
    ).union(batches)
    join_keys = ["origin", "name"]
    joined = expected.toDF(*join_keys, "rows_noted", "amount_noted").join(
        actual.toDF(*join_keys, "rows_stored", "amount_stored"), join_keys, "full"
    )
    return joined.fillna({"rows_noted": 0, "rows_stored": 0})


def count_sales(snapshot: Snapshot) -> dict[str, int]:
    """Count stored sales per partition, scanning only those written since counts were cached."""
    cached = snapshot.marks.get(_ROW_COUNTS_KEY, {})
    versions = snapshot.versions(SALES)
    counts = {
        period: cached[version]
        for period, version in versions.items()
        if version in cached
    }
    if changed := versions.keys() - counts.keys():
        sales = snapshot.read_periods(SALES, changed)
        counts.update(
            sales.groupBy(snapshot.grain.period("sale_date")).count().collect()
        )
    return counts


def record_sales_counts(txn: Transaction, counts: Mapping[str, int]) -> None:
    """Cache each sales partition's row count, keyed by its current version."""
    versions = txn.versions(SALES)
    txn.marks[_ROW_COUNTS_KEY] = {
        versions[period]: count for period, count in counts.items()
    }

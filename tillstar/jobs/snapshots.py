"""Job that syncs the stored sales with full snapshots that have no row IDs or load times."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.ledgers import remove_sales_from_ledgers
from tillstar.operators.differences import (
    expand_changes_to_rows,
    null_safe_filter_join,
    build_sale_date_filter,
    diff_sales,
)
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.tables import SALES, STORED_SALES, Table
from tillstar.sources.warehouse import Transaction, Warehouse

SALES_CHANGES = Table(
    "sales_changes",
    f"edition int, {SALES.ddl}, copies_before bigint, copies_after bigint, action string",
    dated_by="sale_date",
)


def sync_snapshot(snapshot_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync the stored sales to a full snapshot and return the changes logged by this call.

    The first snapshot is stored as is. After that, only partitions that differ are rewritten.
    Changes are written to ``sales_changes`` in the same commit and tagged with its edition number,
    so rerunning after an interruption neither loses nor duplicates them.

    Retained sales keep their load time and origin. Deleted sales are removed from the ledgers, so
    redelivering their original feed line or batch loads them again.
    """
    snapshot_df = SALES.conform(snapshot_df)
    with warehouse.edit() as txn:
        if not txn.has(SALES):
            txn.replace(STORED_SALES, snapshot_df)
            return txn.read(SALES_CHANGES)
        changes = diff_sales(txn.read(SALES), snapshot_df)
        entries = changes.withColumn("edition", F.lit(warehouse.edition_number() + 1))
        old_versions = txn.versions(SALES_CHANGES)
        logged_changes = txn.append(SALES_CHANGES, entries)
        # The change log is partitioned like the sales, so its changed partitions are those to rewrite.
        periods = {
            period
            for period, _ in txn.versions(SALES_CHANGES).items() - old_versions.items()
        }
        if periods:
            _apply(txn, logged_changes.drop("edition"), periods)
        return logged_changes


def _apply(txn: Transaction, changes: DataFrame, periods: set[str]) -> None:
    existing = txn.read_periods(STORED_SALES, periods)
    removals = changes.filter(F.col("action") == "removed")
    # Individual duplicates matter only if a ledger tracks them or some copies of the sale remain.
    # The anti join drops all others, so row-level matching can skip their files.
    partial_removal_days = (
        removals.filter(F.col("copies_after") > 0).select("sale_date").distinct()
    )
    in_ledger = F.isnotnull("line_id") | F.isnotnull("batch_id")
    candidates = existing.filter(
        in_ledger | build_sale_date_filter(partial_removal_days)
    )
    row_changes = expand_changes_to_rows(candidates, changes)
    is_removed = F.col("fate") == "removed"
    unchanged = null_safe_filter_join(existing, removals, SALES.columns, "left_anti")
    remaining = row_changes.filter(~is_removed).drop("fate")
    write_tasks = [
        lambda: txn.swap_periods(STORED_SALES, periods, unchanged.union(remaining)),
        lambda: remove_sales_from_ledgers(txn, row_changes.filter(is_removed)),
    ]
    concurrent_map(txn.spark, call, write_tasks)

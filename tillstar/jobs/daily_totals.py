"""Daily totals per store, updated incrementally from the files added since the last merge."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, Days, DaySet
from tillstar.functions.money import sum_amounts
from tillstar.jobs.ledgers import DAILY_TOTALS, MERGED_PARTS
from tillstar.jobs.merging import merge_totals, overwrite_days
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.sources.tables import INCOMING_SALES, SALES, TablePart, Source, Table
from tillstar.sources.warehouse import Transaction, Snapshot, Warehouse

# A part's merge watermark is an ISO timestamp. These sentinels sort before and after any timestamp.
_NOTHING, _EVERYTHING = "", "all"


@dataclass(frozen=True)
class StoredTotalsSource:
    """A source for the revenue-drop check that reads pre-aggregated totals instead of raw sales.

    The check only needs daily revenue per store, so it produces the same alerts from far fewer
    rows. The totals are current as of the last :func:`merge_daily_totals`.
    """

    warehouse: Warehouse
    dimensions: Source

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read sales as one row per store and day; delegate other tables to ``dimensions``."""
        if table != SALES:
            return self.dimensions.read(table, days)
        totals = self.warehouse.as_source().read(DAILY_TOTALS, days)
        return totals.select(*STORE_DAY_KEYS, F.col("revenue").alias("total_amount"))


def merge_daily_totals(
    source: Source, warehouse: Warehouse, loaded_before: datetime | None = None
) -> DataFrame:
    """Incrementally merge the source's sales into the stored daily totals.

    Merged files are tracked alongside the totals, and only unmerged files are read, regardless of
    sale date or load time. If a merged file was deleted or modified (e.g. by a restatement), its
    dates are recomputed. A database source has no files, so it is always fully recomputed.

    Rows loaded at or after ``loaded_before`` are deferred to the next merge. Returns all totals,
    each with the action this merge took: ``unchanged``, ``inserted`` or ``updated``.
    """
    cutoff = _EVERYTHING if loaded_before is None else loaded_before.isoformat()
    previous_snapshot = warehouse.current()
    parts = source.parts(SALES)
    with warehouse.edit() as txn:
        watermarks = _reconcile_merged_parts(txn, parts)
        pending_by_watermark = defaultdict(list)
        for part in parts:
            if (watermark := watermarks.get(part, _NOTHING)) < cutoff:
                pending_by_watermark[watermark].append(part)
                watermarks[part] = cutoff
        increments = [
            source.read_parts(INCOMING_SALES, pending_parts).filter(
                _is_loaded_before(cutoff) & ~_is_loaded_before(watermark)
            )
            for watermark, pending_parts in pending_by_watermark.items()
        ]
        if increments or not txn.has(DAILY_TOTALS):
            sales = reduce(
                DataFrame.union, increments, INCOMING_SALES.rows(txn.spark, [])
            )
            merge_totals(
                txn, DAILY_TOTALS, STORE_DAY_KEYS, _aggregate_daily_totals(sales)
            )
        entries = [(*part, watermark) for part, watermark in watermarks.items()]
        txn.replace(MERGED_PARTS, MERGED_PARTS.rows(txn.spark, entries))
    return _with_merge_actions(previous_snapshot, warehouse.current())


def _reconcile_merged_parts(
    txn: Transaction, parts: list[TablePart]
) -> dict[TablePart, str]:
    """Invalidate the dates covered by stale parts and return the remaining parts' watermarks."""
    watermarks = {
        TablePart(path, version, days and DateRange.parse(days)): watermark
        for path, version, days, watermark in txn.read(MERGED_PARTS).collect()
    }
    stale_days = {part.days for part in watermarks.keys() - set(parts)}
    if None in stale_days:
        txn.drop(DAILY_TOTALS)
        return {}
    if stale_days:
        overwrite_days(
            txn, DAILY_TOTALS, DaySet.of(stale_days), DAILY_TOTALS.rows(txn.spark, [])
        )
    return {
        part: watermark
        for part, watermark in watermarks.items()
        if part.days not in stale_days
    }


def _is_loaded_before(cutoff: str) -> Column:
    """Match rows loaded before ``cutoff``. A null load time precedes every timestamp."""
    if cutoff in (_NOTHING, _EVERYTHING):
        return F.lit(cutoff == _EVERYTHING)
    return F.isnull("loaded_at") | (
        F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    )


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.dropna(subset=list(STORE_DAY_KEYS))
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            sum_amounts("total_amount").alias("revenue"),
            F.sum("units_sold").alias("total_units"),
            F.count("*").alias("num_transactions"),
        )
    )


def _with_merge_actions(before: Snapshot, after: Snapshot) -> DataFrame:
    versions = after.versions(DAILY_TOTALS).items()
    changed = {period for period, _ in versions - before.versions(DAILY_TOTALS).items()}
    metrics = F.struct("revenue", "total_units", "num_transactions")
    previous = before.read_periods(DAILY_TOTALS, changed).select(
        *STORE_DAY_KEYS, metrics.alias("earlier")
    )
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") != metrics, "updated")
        .otherwise("unchanged")
    )
    joined = after.read_periods(DAILY_TOTALS, changed).join(
        previous, list(STORE_DAY_KEYS), "left"
    )
    unchanged_totals = after.read_periods(
        DAILY_TOTALS, after.periods(DAILY_TOTALS) - changed
    )
    return joined.select(*DAILY_TOTALS.columns, action.alias("action")).union(
        unchanged_totals.withColumn("action", F.lit("unchanged"))
    )

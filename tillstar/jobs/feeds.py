"""Jobs that load raw sales feeds: incremental ingestion, restatement and the nightly pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange
from tillstar.jobs.checks import recompute_alerts
from tillstar.jobs.dashboard import refresh_dashboard_incrementally
from tillstar.jobs.ledgers import FEED_LINES, MERGED_FEED_KEY, supersede_lines
from tillstar.jobs.merging import replace_groups
from tillstar.operators.drops import DEFAULT_RULE, DropRule
from tillstar.operators.feed import (
    ACCEPTED,
    accepted_sales,
    rejected_lines,
    validate_lines,
)
from tillstar.operators.reports import sales_totals
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import (
    DIMENSIONS,
    SALES,
    SALES_FEED,
    STORED_SALES,
    Source,
    Table,
)
from tillstar.sources.warehouse import Transaction, Warehouse

QUARANTINE = Table("quarantine", f"{SALES_FEED.ddl}, status string")

# Checkpoint key that is only set while a nightly run is incomplete.
_UNCHECKED_DAYS_KEY = "nightly_unchecked_days"


def ingest_feed(feed: DataFrame, dimensions: Source, warehouse: Warehouse) -> DataFrame:
    """Append a feed's valid lines to the sales, quarantine the rest, and return the new lines.

    Skips lines that any of these jobs has ingested since the sales table was last overwritten.
    """
    with warehouse.edit() as txn:
        return ingest_lines(txn, feed, dimensions)


def ingest_lines(txn: Transaction, feed: DataFrame, dimensions: Source) -> DataFrame:
    """Ingest a feed as in :func:`ingest_feed`, within an existing transaction."""
    new_lines = _filter_new_lines(txn, FEED_LINES, _validate_feed(feed, dimensions))
    outputs = {
        FEED_LINES: new_lines,
        STORED_SALES: accepted_sales(new_lines),
        QUARANTINE: _filter_new_lines(txn, QUARANTINE, rejected_lines(new_lines)),
    }
    concurrent_map(txn.spark, txn.append, outputs.keys(), outputs.values())
    return new_lines


def restate_store_days(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite stored sales by store-day with a feed's valid lines, and quarantine the rest.

    Returns the totals for every stored store-day with its action: ``replaced``, ``added`` or
    ``kept``. Only the partitions affected by the feed are rewritten.
    """
    lines = _validate_feed(feed, warehouse.as_source())
    with warehouse.edit() as txn:
        replaced_sales = _restate_sales(txn, lines)
    actions = (
        accepted_sales(lines)
        .select(*STORE_DAY_KEYS, F.lit(False).alias("was_stored"))
        .union(replaced_sales.select(*STORE_DAY_KEYS, F.lit(True)))
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.when(F.bool_or("was_stored"), "replaced")
            .otherwise("added")
            .alias("action")
        )
    )
    return (
        sales_totals(warehouse.read(SALES), *STORE_DAY_KEYS)
        .join(actions, list(STORE_DAY_KEYS), "left")
        .select(
            *STORE_DAY_KEYS,
            "action",
            "num_transactions",
            F.col("total_revenue").alias("revenue"),
        )
        .fillna({"action": "kept"})
    )


def nightly_load_and_check(
    feed: DataFrame, warehouse: Warehouse, rule: DropRule = DEFAULT_RULE
) -> DateRange | None:
    """Restate sales from a feed, recompute alerts for its date range, and publish the reports.

    Each step commits with a checkpoint of the remaining work, so the next run resumes after an
    interruption, even with a different feed. Returns the date range of the accepted lines, if any.
    """
    lines = _validate_feed(feed, warehouse.as_source())
    accepted_sale_date = F.when(F.col("status") == ACCEPTED, F.col("sale_date"))
    fingerprint, min_date, max_date = lines.agg(
        F.bit_xor(F.xxhash64(*lines.columns)),
        F.min(accepted_sale_date),
        F.max(accepted_sale_date),
    ).first()

    if warehouse.current().marks.get(MERGED_FEED_KEY) != str(fingerprint):
        with warehouse.edit() as txn:
            _restate_sales(txn, lines)
            txn.marks[MERGED_FEED_KEY] = str(fingerprint)
            if min_date is not None:
                txn.marks.setdefault(_UNCHECKED_DAYS_KEY, []).extend(
                    map(str, (min_date, max_date))
                )
    if _UNCHECKED_DAYS_KEY in warehouse.current().marks:
        with warehouse.edit() as txn:
            unchecked_days = sorted(
                map(date.fromisoformat, txn.marks.pop(_UNCHECKED_DAYS_KEY))
            )
            recompute_alerts(
                txn, txn, DateRange(unchecked_days[0], unchecked_days[-1]), rule
            )
    with warehouse.edit() as txn:
        refresh_dashboard_incrementally(txn)
        del txn.marks[MERGED_FEED_KEY]
    return None if min_date is None else DateRange(min_date, max_date)


def _validate_feed(feed: DataFrame, dimensions: Source) -> DataFrame:
    return materialize(
        validate_lines(SALES_FEED.conform(feed), *map(dimensions.read, DIMENSIONS))
    )


def _restate_sales(txn: Transaction, lines: DataFrame) -> DataFrame:
    supersede_lines(txn, accepted_sales(lines))
    txn.append(FEED_LINES, _filter_new_lines(txn, FEED_LINES, lines))
    txn.append(QUARANTINE, _filter_new_lines(txn, QUARANTINE, rejected_lines(lines)))
    return replace_groups(txn, STORED_SALES, STORE_DAY_KEYS, accepted_sales(lines))


def _filter_new_lines(txn: Transaction, table: Table, lines: DataFrame) -> DataFrame:
    """Return the lines not yet in ``table``. An ID range filter lets the scan skip most files."""
    periods = txn.periods(table)
    if periods and table.dated_by:
        periods &= txn.grain.periods_of(lines, table.dated_by)
    if not periods:
        return lines
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    existing = txn.read_periods(table, periods).filter(
        F.col("line_id").between(min_id, max_id)
    )
    return materialize(lines.join(existing, "line_id", "left_anti"))

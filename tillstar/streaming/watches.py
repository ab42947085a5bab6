"""Streaming revenue-drop alerts and cap crossings, corrected as out-of-order sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import DateRange
from tillstar.functions.money import TOTAL_TYPE, sum_amounts
from tillstar.jobs.checks import ALERTS
from tillstar.jobs.merging import merge_totals
from tillstar.operators.drops import (
    DEFAULT_RULE,
    DropRule,
    store_alerts,
    weekday_history,
)
from tillstar.operators.ordering import running_totals
from tillstar.operators.partitioning import splittable_join
from tillstar.operators.series import STORE_DAY_KEYS, daily_revenue
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import start_stream

LIVE_REVENUE = Table(
    "live_revenue",
    "store_id bigint, sale_date date, revenue decimal(28,2)",
    dated_by="sale_date",
)
LIVE_ALERTS = Table("live_alerts", ALERTS.ddl, ALERTS.dated_by)

WATCHED_UPLOADS = Table(
    "watched_uploads",
    "store_id bigint, sale_date date, loaded_at timestamp_ntz, amount decimal(28,2)",
    dated_by="sale_date",
)
CAP_CROSSINGS = Table(
    "cap_crossings",
    "store_id bigint, sale_date date, revenue_cap decimal(18,2), crossed_at timestamp_ntz, "
    "revenue_at_crossing decimal(28,2)",
    dated_by="sale_date",
)


def start_drop_alerts(
    sales: DataFrame,
    stores: DataFrame,
    warehouse: Warehouse,
    date_range: DateRange,
    rule: DropRule = DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain revenue-drop alerts for ``date_range``, matching a backfill over all rows so far.

    A row affects its own day's revenue and the baselines of the following weeks. Alerts for those
    partitions are recomputed from the stored daily totals, which can raise or retract alerts.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        changed_periods = merge_totals(
            txn, LIVE_REVENUE, STORE_DAY_KEYS, daily_revenue(batch_df)
        )
        stale_periods = txn.grain.around(changed_periods, after=rule.reach)
        daily_totals = txn.read_periods(
            LIVE_REVENUE, txn.grain.around(stale_periods, before=rule.reach)
        )
        alerts = store_alerts(
            weekday_history(daily_totals, date_range, rule.weeks), stores, rule
        )
        txn.replace_periods(LIVE_ALERTS, stale_periods, alerts)

    amounts = sales.select(*STORE_DAY_KEYS, "total_amount")
    return start_stream("drop_alerts", amounts, warehouse, process_batch, every)


def start_cap_crossings(
    sales: DataFrame, caps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Record when each store-day's cumulative revenue first exceeded its cap.

    Revenue accumulates in ``loaded_at`` order rather than processing order. Per-upload amounts are
    stored because an out-of-order file can change the crossing time. Uploads are append-only, and
    each micro-batch recomputes crossings only for the affected store-days.
    """
    valid_caps = caps.dropna(subset="revenue_cap")
    store_day_keys = list(STORE_DAY_KEYS)
    upload_keys = [*STORE_DAY_KEYS, "loaded_at"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        amounts = batch_df.groupBy(upload_keys).agg(
            sum_amounts("total_amount").alias("amount")
        )
        new_uploads = txn.append(
            WATCHED_UPLOADS, amounts.join(valid_caps, store_day_keys, "left_semi")
        )
        affected_store_days = materialize(new_uploads.select(store_day_keys).distinct())
        periods = txn.grain.periods_of(affected_store_days, "sale_date")
        uploads = (
            txn.read_periods(WATCHED_UPLOADS, periods)
            .transform(
                splittable_join, affected_store_days, store_day_keys, "left_semi"
            )
            .groupBy(upload_keys)
            .agg(sum_amounts("amount").alias("amount"))
        )
        unaffected_crossings = txn.read_periods(CAP_CROSSINGS, periods).join(
            affected_store_days, store_day_keys, "left_anti"
        )
        crossings = unaffected_crossings.unionByName(
            find_first_cap_crossings(uploads, valid_caps)
        )
        txn.replace_periods(CAP_CROSSINGS, periods, crossings)

    valid_sales = sales.select(*upload_keys, "total_amount").dropna()
    return start_stream("cap_crossings", valid_sales, warehouse, process_batch, every)


def find_first_cap_crossings(uploads: DataFrame, caps: DataFrame) -> DataFrame:
    """Find each store-day's first upload where cumulative revenue is positive and above the cap."""
    cumulative_df = running_totals(
        uploads, ["loaded_at"], {"amount": F.col("amount")}, STORE_DAY_KEYS
    )
    cumulative_revenue = (F.col("amount_before") + F.col("amount")).cast(TOTAL_TYPE)
    return (
        splittable_join(cumulative_df, caps, STORE_DAY_KEYS)
        .filter((cumulative_revenue > 0) & (cumulative_revenue > F.col("revenue_cap")))
        .groupBy(*STORE_DAY_KEYS, "revenue_cap")
        .agg(
            F.min("loaded_at").alias("crossed_at"),
            F.min_by(cumulative_revenue, "loaded_at").alias("revenue_at_crossing"),
        )
    )

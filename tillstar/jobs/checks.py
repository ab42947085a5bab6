"""Jobs that run the revenue-drop check and persist its alerts and reports."""

from __future__ import annotations

import logging
import time
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, Days, DaySet
from tillstar.jobs.merging import overwrite_days
from tillstar.jobs.run_log import ALERT_LOG, REJECTED_RUNS, RUN_LEDGER, RunLog
from tillstar.operators import drops
from tillstar.operators.alert_text import render_reports, with_check_date
from tillstar.operators.drops import DEFAULT_RULE, DropRule
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import CHECK_RUNS, SALES, STORES, Source, Table
from tillstar.sources.warehouse import Transaction, Warehouse

ALERTS = Table(
    "alerts",
    "check_date date, method int, store_id bigint, store_name string, "
    "revenue double, baseline double, pct_change double",
    dated_by="check_date",
)

logger = logging.getLogger(__name__)


class CheckRun(NamedTuple):
    """A run's alerts (ordered by method and store), numbered report lines and ledger entry."""

    alerts: DataFrame
    report: DataFrame
    entry: DataFrame


def run_check(
    source: Source,
    run_date: date | str | None = None,
    rule: DropRule = DEFAULT_RULE,
    run_at: datetime | None = None,
    run_id: int | None = None,
) -> CheckRun:
    """Check the day before ``run_date`` and render the report. ``run_date`` defaults to today.

    A malformed run date raises ``ValueError`` before anything is read or written. The default
    ``run_id`` is the current time in microseconds.
    """
    check_date = drops.get_check_date(run_date)
    alerts = materialize(
        _compute_alerts(source, DateRange(check_date, check_date), rule)
    )
    run_id = time.time_ns() // 1000 if run_id is None else run_id
    run = RUN_LEDGER.row(
        alerts.sparkSession, run_id, str(run_at or datetime.now()), str(check_date)
    )
    return CheckRun(
        alerts.orderBy("method", "store_id"), render_reports(alerts, run, rule), run
    )


def run_daily_check(
    source: Source,
    warehouse: Warehouse,
    run_date: date | str | None = None,
    rule: DropRule = DEFAULT_RULE,
    run_at: datetime | None = None,
    run_id: int | None = None,
) -> CheckRun:
    """Call :func:`run_check` and append its report to the log, even if there are no alerts.

    Pass a ``run_id`` to make retries idempotent; otherwise each retry is logged as a new run.
    """
    run = run_check(source, run_date, rule, run_at, run_id)
    with warehouse.edit() as txn:
        run_log = RunLog(txn)
        if run_id is None or not run_log.unseen(run.entry).isEmpty():
            run_log.add(run.entry, {ALERT_LOG: run.report})
    return run


def write_report(report: DataFrame, path: str) -> None:
    """Write one report, or the whole log, as UTF-8 text.

    ``path`` must be a new directory. Reading its part files in name order preserves line order.
    """
    report.orderBy("run_at", "run_id", "line_no").select("line").write.text(path)


def log_check_runs(
    source: Source,
    warehouse: Warehouse,
    run_requests: DataFrame,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Run the check for each request that is not logged yet and append the reports to the log.

    ``run_requests`` has ``run_id``, ``run_at`` and ``date_arg``. All runs share one scan of the
    required dates. Requests with a malformed date are written to ``refused_runs`` and returned.
    """
    dated_runs = with_check_date(CHECK_RUNS.conform(run_requests))
    is_valid = F.col("check_date").isNotNull()
    with warehouse.edit() as txn:
        run_log = RunLog(txn)
        new_runs = run_log.unseen(dated_runs)
        valid_runs = new_runs.filter(is_valid)
        outputs = {REJECTED_RUNS: new_runs.filter(~is_valid)}
        # Collect as strings: Python cannot represent the day before year 1, which has no sales.
        if (
            check_dates := valid_runs.select(F.col("check_date").cast("string"))
            .distinct()
            .collect()
        ):
            days = (
                date.fromisoformat(day)
                for (day,) in check_dates
                if day >= str(date.min)
            )
            alerts = materialize(_compute_alerts(source, DaySet.of_days(days), rule))
            outputs[ALERT_LOG] = render_reports(alerts, valid_runs, rule)
        rejected_runs, *_ = run_log.add(new_runs, outputs)
    if num_rejected := rejected_runs.count():
        logger.warning(
            "refused %d runs with a malformed date; see refused_runs", num_rejected
        )
    return rejected_runs


def backfill_alerts(
    source: Source, warehouse: Warehouse, days: DateRange, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Recompute, overwrite and return the alerts for a date range, leaving other dates intact."""
    with warehouse.edit() as txn:
        recompute_alerts(source, txn, days, rule)
    return warehouse.read(ALERTS, days)


def recompute_alerts(
    source: Source, txn: Transaction, days: DateRange, rule: DropRule
) -> None:
    """Overwrite the alerts for a date range within an existing transaction."""
    overwrite_days(txn, ALERTS, days, _compute_alerts(source, days, rule))


def _compute_alerts(source: Source, days: Days, rule: DropRule) -> DataFrame:
    sales = source.read(SALES, drops.get_required_days(days, rule.weeks))
    return drops.anomaly_backfill(sales, source.read(STORES), days, rule)

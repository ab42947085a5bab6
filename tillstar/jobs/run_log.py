"""Run history for the revenue-drop check, with a ledger that indexes it by run ID.

The log accumulates one directory per run over years, and a retry may have a different date. Each
run therefore also has one row in a ledger bucketed by ``run_id``. Buckets are rewritten on every
insert, so each stays a single small directory, which is all that a lookup has to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import Days
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.periods import UNDATED, collect_buckets
from tillstar.sources.tables import CHECK_RUNS, Table
from tillstar.sources.warehouse import Transaction, Snapshot

# ``check_date`` is null for rejected runs.
RUN_LEDGER = Table(
    "run_ledger",
    "run_id bigint, run_at timestamp_ntz, check_date date",
    bucketed_by="run_id",
)
ALERT_LOG = Table(
    "alert_log", f"{RUN_LEDGER.ddl}, line_no int, line string", "check_date"
)
REJECTED_RUNS = Table("refused_runs", CHECK_RUNS.ddl)


class RunLog:
    """Run history scoped to one transaction. Runs are rows of ``run_id, run_at, check_date``."""

    def __init__(self, txn: Transaction) -> None:
        self._draft = txn
        if not txn.has(RUN_LEDGER) and (txn.has(ALERT_LOG) or txn.has(REJECTED_RUNS)):
            self._index_history()

    def unseen(self, runs: DataFrame) -> DataFrame:
        """Return the runs not yet logged. A rejected run can be retried with a valid date."""
        buckets = _find_stored_buckets(self._draft, runs)
        if not buckets:
            return runs
        join_key = F.struct("run_id", F.isnull("check_date"))
        existing = self._draft.read_periods(RUN_LEDGER, buckets).select(
            join_key.alias("known")
        )
        return runs.join(existing, join_key == F.col("known"), "left_anti")

    def add(self, runs: DataFrame, outputs: dict[Table, DataFrame]) -> list[DataFrame]:
        """Record runs in the ledger, append ``outputs`` to their tables and return those rows."""

        def write(table: Table, df: DataFrame) -> DataFrame | None:
            if table is not RUN_LEDGER:
                return txn.append(table, df)
            buckets = _find_stored_buckets(txn, df)
            merged = txn.read_periods(table, buckets).union(df)
            return txn.swap_periods(table, buckets, merged)

        txn = self._draft
        outputs = outputs | {RUN_LEDGER: RUN_LEDGER.conform(runs)}
        return concurrent_map(txn.spark, write, outputs.keys(), outputs.values())[:-1]

    def _index_history(self) -> None:
        """Backfill a missing ledger from the run history and rewrite the log into partitions."""
        log = self._draft.replace(ALERT_LOG, self._draft.read(ALERT_LOG))
        rejected = self._draft.read(REJECTED_RUNS).select(
            "run_id", "run_at", F.lit(None)
        )
        self._draft.replace(
            RUN_LEDGER, log.select(RUN_LEDGER.columns).distinct().union(rejected)
        )


def read_logged_reports(snapshot: Snapshot, days: Days | None = None) -> DataFrame:
    """Return the report lines of all runs, optionally filtered by check date."""
    periods = snapshot.periods(ALERT_LOG, days) | {UNDATED}
    return ALERT_LOG.within(snapshot.read_periods(ALERT_LOG, periods), days)


def read_logged_report(snapshot: Snapshot, run_id: int) -> DataFrame:
    """Return a run's report lines, if any, reading only its ledger bucket and date partition."""
    periods = {UNDATED}
    if snapshot.has(RUN_LEDGER):
        lookup_df = RUN_LEDGER.row(snapshot.spark, run_id, None, None)
        runs = snapshot.read_periods(
            RUN_LEDGER, _find_stored_buckets(snapshot, lookup_df)
        )
        periods = snapshot.grain.periods_of(
            runs.filter(F.col("run_id") == run_id), "check_date"
        )
    return snapshot.read_periods(ALERT_LOG, periods).filter(F.col("run_id") == run_id)


def _find_stored_buckets(snapshot: Snapshot, runs: DataFrame) -> set[str]:
    stored_buckets = snapshot.periods(RUN_LEDGER)
    return stored_buckets and stored_buckets & collect_buckets(runs, "run_id")

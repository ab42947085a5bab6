"""Job that imports a text log of past revenue-drop checks."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.differences import null_safe_filter_join
from tillstar.operators.log_alignment import align_log
from tillstar.operators.log_parsing import ParsedLog, parse_log
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.files import escape_glob
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Transaction, Warehouse

IMPORTED_ALERTS = Table(
    "imported_alerts",
    "run_no bigint, run_at timestamp_ntz, check_date date, method int, alert_no int, "
    "store_name string, revenue decimal(28,2), baseline decimal(28,2), pct_change double",
)
UNREADABLE_LINES = Table("unreadable_log_lines", "line_no bigint, line string")
# All runs, including those without alerts.
IMPORTED_RUNS = Table("imported_runs", "run_no bigint, run_at timestamp_ntz")
_TABLES = (IMPORTED_RUNS, IMPORTED_ALERTS, UNREADABLE_LINES.extended("run_no bigint"))

logger = logging.getLogger(__name__)


def import_log(path: str, warehouse: Warehouse) -> DataFrame:
    """Import the runs and alerts from a UTF-8 log and return all alerts imported so far.

    ``path`` is a file, or a directory of part files read in name order. The log may have grown or
    been rotated since an earlier import. Existing runs keep their ``run_no`` and are completed if
    they were truncated. New runs are numbered sequentially after the last stored run.
    Lines that match no known format or fall outside a section go to ``unreadable_log_lines``.
    """
    parsed = parse_log(_read_ordered_lines(warehouse.spark, path))
    with warehouse.edit() as draft:
        aligned = align_log(parsed, ParsedLog(*map(draft.read, _TABLES)))
        *_, unreadable = concurrent_map(
            draft.spark, partial(_append_new_rows, draft), _TABLES, aligned
        )
    if count := unreadable.count():
        logger.warning("could not read %d lines; see %s", count, UNREADABLE_LINES.name)
    return warehouse.read(IMPORTED_ALERTS)


def _read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with a sortable position, since a large file is split across tasks.

    The generated IDs increase within each block and are materialized to keep them stable.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"),
    )
    text = spark.read.text(escape_glob(path))
    return materialize(
        text.select(position.alias("position"), F.col("value").alias("line"))
    )


def _append_new_rows(draft: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    # Line numbers restart in each log, so exclude them from the deduplication key.
    keys = [name for name in table.columns if name != "line_no"]
    return draft.append(
        table, null_safe_filter_join(rows, draft.read(table), keys, "left_anti")
    )

"""Streaming detection of silences (gaps in a store's uploads) from out-of-order data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import DateRange, timestamp_ntz_literal, interval_to_hours
from tillstar.operators.series import of_known_stores
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import start_stream

_SILENCE_DDL = "store_id bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_hours bigint"
CLOSED_SILENCES = Table("closed_silences", _SILENCE_DDL, dated_by="resumed_at")
# The next two tables have at most one row per store.
OPEN_SILENCES = Table("open_silences", _SILENCE_DDL)
UPLOAD_SPANS = Table(
    "upload_spans",
    "store_id bigint, first_upload timestamp_ntz, last_upload timestamp_ntz",
)


def start_upload_silences(
    sales: DataFrame,
    stores: DataFrame,
    warehouse: Warehouse,
    max_gap_hours: int = 36,
    every: str | None = None,
) -> StreamingQuery:
    """Record every gap longer than ``max_gap_hours`` in a store's uploads.

    Open silences are measured up to the latest upload across all stores. Individual uploads are
    not stored, because a late upload can only split the silence that contains it. Each micro-batch
    appends newly closed silences and rewrites only the partitions containing silences it splits.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # A silence cannot fit in a max_gap_hours bucket, so only its first and last uploads matter.
        time_bucket = F.floor(
            interval_to_hours(
                F.col("first_upload") - timestamp_ntz_literal(datetime.min)
            )
            / max_gap_hours
        )
        batch_spans = materialize(_aggregate_upload_spans(batch_df, time_bucket))
        store_spans = txn.read(UPLOAD_SPANS)
        overlapping_silences = _pop_overlapping_silences(txn, batch_spans)
        active_spans = _split_spans_by_silences(
            store_spans, overlapping_silences
        ).unionByName(batch_spans)
        txn.append(
            CLOSED_SILENCES,
            of_known_stores(_find_upload_gaps(active_spans, max_gap_hours), stores),
        )

        store_spans = txn.replace(
            UPLOAD_SPANS, _aggregate_upload_spans(store_spans.unionByName(batch_spans))
        )
        latest_upload = store_spans.agg(F.max("last_upload")).scalar()
        trailing_gaps = _select_silences(
            store_spans, F.col("last_upload"), latest_upload, max_gap_hours
        )
        open_silences = of_known_stores(trailing_gaps, stores).withColumn(
            "resumed_at", F.lit(None)
        )
        txn.replace(OPEN_SILENCES, open_silences)

    uploads = sales.select("store_id", "loaded_at", "loaded_at").toDF(
        *UPLOAD_SPANS.columns
    )
    return start_stream("upload_silences", uploads, warehouse, process_batch, every)


def read_silences(warehouse: Warehouse) -> DataFrame:
    """Return all closed and open silences. Open silences have a null ``resumed_at``."""
    snapshot = warehouse.current()
    return snapshot.read(CLOSED_SILENCES).union(snapshot.read(OPEN_SILENCES))


def _aggregate_upload_spans(spans: DataFrame, *extra_keys: Column) -> DataFrame:
    bounds = F.min("first_upload").alias("first_upload"), F.max("last_upload").alias(
        "last_upload"
    )
    return (
        spans.groupBy("store_id", *extra_keys).agg(*bounds).select(UPLOAD_SPANS.columns)
    )


def _pop_overlapping_silences(txn: Transaction, batch_spans: DataFrame) -> DataFrame:
    """Remove and return the closed silences that overlap a new upload span of the same store."""
    date_range = DateRange.spanning(
        batch_spans.select(F.col("first_upload").cast("date")), "first_upload"
    )
    candidate_periods = date_range and txn.periods(
        CLOSED_SILENCES, DateRange(date_range.first, date.max)
    )
    if not candidate_periods:
        return txn.read_periods(CLOSED_SILENCES, set())
    silences = txn.read_periods(CLOSED_SILENCES, candidate_periods)
    overlaps = (batch_spans.first_upload < silences.resumed_at) & (
        batch_spans.last_upload > silences.silent_from
    )
    same_store = silences.store_id == batch_spans.store_id
    overlapping_silences = materialize(
        silences.join(batch_spans, same_store & overlaps, "left_semi")
    )
    if periods := txn.grain.periods_of(overlapping_silences, "resumed_at"):
        existing_silences = txn.read_periods(CLOSED_SILENCES, periods)
        unaffected_silences = existing_silences.join(
            overlapping_silences, ["store_id", "silent_from"], "left_anti"
        )
        txn.swap_periods(CLOSED_SILENCES, periods, unaffected_silences)
    return overlapping_silences


def _split_spans_by_silences(spans: DataFrame, silences: DataFrame) -> DataFrame:
    """Each store's span, cut into the stretches before, between and after some silences."""
    resumptions = silences.withColumnRenamed("resumed_at", "first_upload")
    store_window = Window.partitionBy("store_id").orderBy("first_upload")
    span_end = F.coalesce(
        F.lead("silent_from").over(store_window),
        F.max("last_upload").over(store_window),
    )
    span_starts = spans.unionByName(resumptions, allowMissingColumns=True)
    return span_starts.select("store_id", "first_upload", span_end.alias("last_upload"))


def _find_upload_gaps(spans: DataFrame, max_gap_hours: int) -> DataFrame:
    store_window = Window.partitionBy("store_id").orderBy("first_upload", "last_upload")
    previous_upload = F.max("last_upload").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _select_silences(
        spans, previous_upload, F.col("first_upload"), max_gap_hours
    )


def _select_silences(
    df: DataFrame, start: Column, end: Column, max_gap_hours: int
) -> DataFrame:
    duration = F.col("resumed_at") - F.col("silent_from")
    return (
        df.select("store_id", start.alias("silent_from"), end.alias("resumed_at"))
        .filter(duration > F.make_dt_interval(hours=F.lit(max_gap_hours)))
        .withColumn("silent_hours", interval_to_hours(duration))
    )

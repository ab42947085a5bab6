"""Streaming ingestion of sales feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import sum_or_zero
from tillstar.jobs.feeds import ingest_lines
from tillstar.operators.feed import ACCEPTED
from tillstar.sources.tables import Source, Table
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import start_stream

# One row per file for each micro-batch that ingested new lines from it.
FILE_RECEIPTS = Table(
    "file_receipts",
    "file_name string, num_lines bigint, accepted_lines bigint, rejected_lines bigint, "
    "accepted_amount decimal(28,2)",
)


def start_feed_ingest(
    feed: DataFrame,
    dimensions: Source,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to sales and quarantine the rest, exactly once per ``line_id``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_accepted = F.col("status") == ACCEPTED
        receipts = (
            ingest_lines(txn, batch_df, dimensions)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("num_lines"),
                F.count_if(is_accepted).alias("accepted_lines"),
                F.count_if(~is_accepted).alias("rejected_lines"),
                sum_or_zero(F.when(is_accepted, F.col("total_amount"))).alias(
                    "accepted_amount"
                ),
            )
        )
        txn.append(FILE_RECEIPTS, receipts)

    return start_stream("feed_ingest", feed, warehouse, process_batch, trigger_interval)


def read_receipts(warehouse: Warehouse) -> DataFrame:
    """Return one receipt per file, aggregated across all micro-batches so far."""
    counts = (
        F.sum(name).alias(name)
        for name in ("num_lines", "accepted_lines", "rejected_lines")
    )
    return (
        warehouse.read(FILE_RECEIPTS)
        .groupBy("file_name")
        .agg(*counts, sum_or_zero("accepted_amount").alias("accepted_amount"))
    )

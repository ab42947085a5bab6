"""Exactly-once streaming writes to the warehouse.

Sales can arrive months late and must not be dropped, so a watermark could never safely evict
entries from Spark's state store. Jobs keep their state in small pre-aggregated warehouse tables
instead, and each micro-batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.sources.warehouse import Transaction, Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one warehouse transaction per micro-batch.

    The batch ID is committed with the changes, so a committed batch that Spark replays after a
    restart is skipped. ``every`` is the trigger interval, e.g. ``"5 minutes"``. If omitted, the
    query processes all available data and stops; the next run resumes from the checkpoint.
    """
    last_batch_key = f"{name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.current().marks.get(last_batch_key, -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{name}: the checkpoint does not match published batch {last_batch_id}"
            )
        with warehouse.edit() as txn:
            process_batch(txn, batch_df)
            txn.marks[last_batch_key] = batch_id

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )

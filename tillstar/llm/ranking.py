"""Top-k search over a segmented index that scales with both index size and query count.

The index is never shuffled. Queries are processed in bounded blocks, with one index scan per block.
Each task computes a local top-k over its own segments, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.batches import limit_arrow_batch_size, positions_within_runs
from tillstar.llm.columns import MAX_ID
from tillstar.llm.storage import read_block, write_shared_blocks
from tillstar.sources.files import escape_glob
from tillstar.sources.scratch import new_scratch_path

_QUERIES_PER_BATCH = 256
_TASKS_PER_MERGE = 1024


class TopK:
    """Running top ``k`` rows per query, sorted by query, descending score and ascending id.

    ``thresholds`` holds the minimum score a row needs to be a candidate for each query.
    """

    def __init__(self, n_queries: int, k: int, least_score: int) -> None:
        self.k = k
        self.thresholds = np.full(n_queries, least_score, np.int64)
        self.queries = self.ids = self.scores = np.zeros(0, np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top-k with candidate rows and their exact scores."""
        eligible = scores >= self.thresholds[queries]
        if not eligible.any():
            return
        queries = np.concatenate([self.queries, queries[eligible]])
        ids = np.concatenate([self.ids, ids[eligible]])
        scores = np.concatenate([self.scores, scores[eligible]])
        order = np.lexsort((ids, -scores, queries))
        ranks = positions_within_runs(queries[order])
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.queries, self.ids, self.scores = (
            queries[top_idx],
            ids[top_idx],
            scores[top_idx],
        )
        self.thresholds[queries[kth_idx]] = scores[kth_idx]


class Segment(Protocol):
    """An index segment with a bounded number of rows."""

    def search(self, queries: Any, top_k: TopK) -> None:
        """Pass every row that could rank in the top k to ``top_k.offer``."""


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters, with loaders for stored segments and query batches."""

    load_segment: Callable[[pa.StructScalar], Segment]
    load_queries: Callable[[pa.RecordBatch], Any]
    k: int
    least_score: int = -MAX_ID

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("ask for at least one row per query")

    @property
    def leader_bytes(self) -> int:
        """Memory used by one query's top-k results, in bytes."""
        return 3 * 8 * self.k


def rank_rows(
    segments: DataFrame, query_blocks: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return ``query_id, rank, row_id, score`` for the top-k rows of each distinct ``query_id``.

    Each partition of ``query_blocks`` is one block. Its result is written before the next scan
    starts, so the shuffle only ever holds the partial top-k results of one block.
    """
    spark = segments.sparkSession
    limit_arrow_batch_size(spark)
    schema = StructType().add("query_id", query_blocks.schema["query_id"].dataType)
    schema = schema.add("row_id", "long").add("score", "long")
    output_dir = new_scratch_path(spark, "ranking")
    for block_idx, block in enumerate(write_shared_blocks(query_blocks)):
        candidates = segments.mapInArrow(
            partial(_compute_partition_top_k, search, block), schema
        )
        _merge_top_k(candidates, search.k).write.parquet(f"{output_dir}/{block_idx}")
    return spark.read.parquet(f"{escape_glob(output_dir)}/*")


def _compute_partition_top_k(
    search: SearchSpec, block: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_batches = read_block(block).to_batches(_QUERIES_PER_BATCH)
    loaded_queries = [search.load_queries(query_batch) for query_batch in query_batches]
    top_ks = [
        TopK(len(query_batch), search.k, search.least_score)
        for query_batch in query_batches
    ]
    for batch in batches:
        for segment in map(search.load_segment, batch.to_struct_array()):
            for queries, top_k in zip(loaded_queries, top_ks):
                segment.search(queries, top_k)
    for query_batch, top_k in zip(query_batches, top_ks):
        columns = [query_batch["query_id"].take(top_k.queries), top_k.ids, top_k.scores]
        yield pa.record_batch(columns, ["query_id", "row_id", "score"])


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge partial results in two stages, so no task receives all candidates for a query."""

    def keep_top_k(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    salted = candidates.withColumn(
        "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    return keep_top_k(keep_top_k(salted, "query_id", "tasks"), "query_id").select(
        "query_id", "rank", F.nullif("row_id", F.lit(MAX_ID)).alias("row_id"), "score"
    )

"""Exact top-k inner product search using a bit-sliced index.

Each segment stores the most significant bits of every component as bitmaps over its rows. Summing
the bitmaps gives a query's approximate scores, 64 rows per machine word. The error from the dropped
bits is bounded, so only rows within that margin of the top k need exact rescoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import bit_slices
from tillstar.llm.batches import to_list_array, flatten_lists, limit_arrow_batch_size
from tillstar.llm.columns import MAX_ID, id_sort_key
from tillstar.llm.ranking import TopK, SearchSpec, rank_rows
from tillstar.llm.storage import repartition_by_weight, materialize

SEGMENT_SCHEMA = (
    "vec_ids array<long>, dropped_bits long, slices binary, width long, vectors binary"
)
_CELLS_PER_BATCH = 1 << 18


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), using double precision.

    Returns ``vec_id, vector``. Embeddings that are null or contain a null or non-finite value are
    filtered out. Duplicate rows are preserved, and other columns are dropped.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < float("inf")

    vector = F.transform(
        "embedding", lambda component: F.floor(scale * component.cast("double"))
    )
    valid_df = embeddings.filter(F.forall("embedding", is_finite))
    return valid_df.select("vec_id", vector.alias("vector"))


def build_vector_index(
    vectors: DataFrame, n_slices: int = 8, segment_cells: int = 1 << 18
) -> DataFrame:
    """Build an index of integer vectors from ``vec_id, vector`` rows, without a shuffle.

    The index can be saved as a Parquet table. Each segment holds about ``segment_cells`` components
    and bit-slices their ``n_slices`` most significant bits. Neither setting affects search results.

    Null vectors are dropped. Vectors may differ in length: missing components count as zero, so an
    empty vector always scores zero, and an oversized vector gets its own segment. Rows are not
    deduplicated. Other columns are ignored, and empty input produces an empty index. The job fails
    if a component's magnitude reaches 2^62.
    """
    if not 1 <= n_slices <= 16:
        raise ValueError("slice between 1 and 16 bits of each component")

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            widths = (lengths.clip(min=1) + 7) // 8 * 8
            for width in np.unique(widths).tolist():
                group, step = batch.filter(widths == width), max(
                    1, segment_cells // width
                )
                for rows in (
                    group.slice(start, step) for start in range(0, len(group), step)
                ):
                    vec_ids = rows["vec_id"].to_numpy()
                    matrix = _to_matrix(rows["vector"], width)
                    yield VectorSegment.build(vec_ids, matrix, n_slices).stored()

    limit_arrow_batch_size(vectors.sparkSession)
    valid_df = vectors.filter(F.isnotnull("vector")).select(
        id_sort_key("vec_id").alias("vec_id"), "vector"
    )
    return materialize(valid_df.mapInArrow(build_segments, SEGMENT_SCHEMA), bulky=True)


def search_vector_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each ``vec_id, vector`` query.

    Returns ``query_id, rank, vec_id, score``. Ties are broken by ascending ``vec_id``, nulls last.
    ``skip_own`` excludes rows with the same id as the query. The index is scanned once per
    ``block_bytes`` of queries.

    Queries are deduplicated by id (which may be null), keeping the lexicographically smallest
    vector. Queries with a null vector are dropped. Other columns are ignored, and the result is
    empty if either input is. The job fails if a top candidate's score overflows 64 bits.
    """
    query_id = F.col("vec_id").cast("long").alias("query_id")
    unique_queries = (
        queries.dropna(subset="vector")
        .groupBy(query_id)
        .agg(F.min("vector").alias("vector"))
    )
    spec = SearchSpec(
        VectorSegment.load, lambda batch: VectorQueries(batch, skip_own), k
    )
    query_blocks = repartition_by_weight(
        unique_queries, 8 * F.size("vector") + spec.leader_bytes, block_bytes
    )
    return rank_rows(index, query_blocks, spec).withColumnRenamed("row_id", "vec_id")


class VectorQueries:
    """A batch of query vectors with an optional filter that excludes self-matches."""

    def __init__(self, batch: pa.RecordBatch, skip_own: bool) -> None:
        self.vectors = batch["vector"]
        self._ids = batch["query_id"].fill_null(MAX_ID).to_numpy()
        self._skip_own = skip_own

    def candidates(self, vec_ids: np.ndarray) -> np.ndarray:
        """Return a bitmap of eligible rows for each query."""
        return bit_slices.to_bitmaps(
            (self._ids[:, None] != vec_ids) | (not self._skip_own)
        )


@dataclass
class VectorSegment:
    """Equal-width vectors, with bit slices of each value's offset from its dimension's minimum."""

    vec_ids: np.ndarray
    dropped_bits: int
    slices: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, vec_ids: np.ndarray, vectors: np.ndarray, n_slices: int
    ) -> VectorSegment:
        """Build a segment, dropping enough low-order bits for the rest to fit in ``n_slices``."""
        deltas = vectors - vectors.min(axis=0)
        dropped_bits = max(0, int(deltas.max()).bit_length() - n_slices)
        slices = bit_slices.to_bit_slices(deltas.T >> dropped_bits, n_slices)
        return cls(vec_ids, dropped_bits, slices, vectors)

    @classmethod
    def load(cls, row: pa.StructScalar) -> VectorSegment:
        """Deserialize a segment from a row produced by ``stored``."""
        vec_ids = row["vec_ids"].values.to_numpy()
        packed = row["vectors"].as_buffer()
        width = row["width"].as_py()
        vectors = np.frombuffer(packed, f"<i{packed.size // width // len(vec_ids)}")
        vectors = vectors.reshape(-1, width)
        shape = (-1, width, -(-len(vec_ids) // 64))
        slices = np.frombuffer(row["slices"].as_buffer(), "<u8").reshape(shape)
        return cls(vec_ids, row["dropped_bits"].as_py(), slices, vectors)

    def stored(self) -> pa.RecordBatch:
        """Serialize to one ``SEGMENT_SCHEMA`` row, using the smallest dtype that fits the vectors."""
        min_dtype = np.min_scalar_type(
            -1 - int(np.abs(self.vectors).max())
        ).newbyteorder("<")
        return pa.record_batch(
            {
                "vec_ids": to_list_array(self.vec_ids, [0, len(self.vec_ids)]),
                "dropped_bits": [self.dropped_bits],
                "slices": [self.slices.tobytes()],
                "width": [self.vectors.shape[1]],
                "vectors": [self.vectors.astype(min_dtype).tobytes()],
            }
        )

    def search(self, queries: VectorQueries, top_k: TopK) -> None:
        """Prune by approximate score, then exactly rescore the top k and rows within the margin."""
        weights = _to_matrix(queries.vectors, self.vectors.shape[1])
        candidates = queries.candidates(self.vec_ids)
        approx_scores = bit_slices.weighted_sums(self._sums, weights)
        # Bound the dropped bits' effect on the gap between two scores, in approximate-score units.
        l1_norms = np.abs(weights).sum(axis=1, dtype=object)
        margins = l1_norms - (l1_norms >> self.dropped_bits)
        thresholds = (
            bit_slices.kth_largest(approx_scores, candidates, top_k.k) - margins
        ).clip(min=0)
        query_idx, row_idx = bit_slices.find_set_bits(
            bit_slices.threshold_mask(approx_scores, candidates, thresholds)
        )
        step = max(1, _CELLS_PER_BATCH // weights.shape[1])
        for batch in (
            slice(start, start + step) for start in range(0, len(row_idx), step)
        ):
            scores = _inner_products(
                weights[query_idx[batch]], self.vectors[row_idx[batch]]
            )
            top_k.offer(query_idx[batch], self.vec_ids[row_idx[batch]], scores)

    @cached_property
    def _sums(self) -> np.ndarray:
        return bit_slices.subset_sums(self.slices)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Extra components would only multiply zeros."""
    components, offsets = flatten_lists(pc.list_slice(vectors, 0, width))
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = components
    if not -(2**62) < matrix.min() <= matrix.max() < 2**62:
        raise OverflowError("a component reaches 2^62; quantise with a smaller scale")
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Intermediate overflow is safe if the result fits in int64."""
    scores = np.einsum("ij,ij->i", left, right)
    if (
        np.abs(np.einsum("ij,ij->i", left, right, dtype=np.float64) - scores) > 2.0**62
    ).any():
        raise OverflowError(
            "a score does not fit 64 bits; quantise with a smaller scale"
        )
    return scores

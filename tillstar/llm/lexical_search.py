"""Exact BM25 ranking of a corpus for any set of queries, using integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import limit_arrow_batch_size, iter_chunks
from tillstar.llm.columns import id_sort_key, sanitize_utf8
from tillstar.llm.max_sketch import (
    MAX_IMPACT,
    SEGMENT_SCHEMA,
    LexicalSegment,
    WeightedQueries,
    split_terms,
)
from tillstar.llm.ranking import SearchSpec, rank_rows
from tillstar.llm.storage import repartition_by_weight, materialize
from tillstar.operators.partitioning import join_totals, splittable_join

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES_PER_QUERY_TERM = 64


@dataclass(frozen=True)
class Bm25Config:
    """BM25 parameters (k1 in tenths, b in percent) and index layout settings.

    Each segment covers about ``segment_bytes`` of text. Increasing ``cells_per_term`` gives larger
    sketches with tighter bounds. Neither setting affects search results.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    segment_bytes: int = 2 << 20
    cells_per_term: float = 8

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b lies between 0 and 100 percent"
            )

    def segment(
        self,
        doc_ids: np.ndarray,
        texts: pa.Array,
        n_documents: int,
        n_terms: int | None,
    ) -> LexicalSegment:
        """Build an index segment for ``texts``, given corpus-wide document and term counts."""
        terms = split_terms(texts)
        encoded = pc.dictionary_encode(terms.values)
        keys = (
            np.repeat(np.arange(len(texts)) << 32, terms.lengths)
            + encoded.indices.to_numpy()
        )
        keys, term_freqs = np.unique(keys, return_counts=True)
        doc_indices = keys >> 32
        postings = keys & 0xFFFFFFFF
        b = self.b_percent
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        length_norms = [
            100 - b + b * n * n_documents // (n_terms or 1)
            for n in terms.lengths.tolist()
        ]
        damping = self.k1_tenths * np.array(length_norms)[doc_indices]
        impacts = 1000 * MAX_IMPACT * term_freqs // (1000 * term_freqs + damping)
        sizes = np.bincount(doc_indices, minlength=len(texts))
        return LexicalSegment.build(
            doc_ids, sizes, encoded.dictionary, postings, impacts, self.cells_per_term
        )


def build_lexical_index(
    documents: DataFrame, config: Bm25Config = Bm25Config()
) -> DataFrame:
    """Index ``doc_id, text`` rows without a shuffle. The result can be saved as a Parquet table.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N
    be the number of documents with at least one term and L the total term count. A document with n
    terms has length norm m = 100 - b + b n N div L, and a term that occurs tf times in it has
    impact 10^9 tf div (1000 tf + k1 m).

    Null or empty text has no terms and never matches. Very long text is indexed untruncated in its
    own segment. Each row is a separate document, including duplicates. Other columns are ignored,
    and empty input gives an empty index.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        id_sort_key("doc_id").alias("doc_id"), sanitize_utf8("text").alias("text")
    )
    corpus_stats = _compute_corpus_stats(texts, config)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in iter_chunks(batch["text"], config.segment_bytes):
                yield config.segment(
                    doc_ids[: len(chunk)], chunk, *corpus_stats
                ).stored()
                doc_ids = doc_ids[len(chunk) :]

    return materialize(texts.mapInArrow(build_segments, SEGMENT_SCHEMA), bulky=True)


def search_lexical_index(
    index: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = 64 << 20
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``item_id, rank, doc_id, score``.

    Queries are ``item_id, text`` rows. A term with document frequency df has weight
    floor(1000 ln((2 N + 2) / (2 df + 1))). The score is the sum of weight times impact over the
    query's distinct terms, and only positive scores are returned. Ties are broken by ascending
    ``doc_id``, nulls last. The index is scanned once per ``block_bytes`` of queries.

    Rows with the same ``item_id``, which may be null, are merged into one query with the union of
    their terms. A query whose text is null, empty or entirely out of vocabulary returns no rows.
    Long queries are not truncated. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    query_bytes = F.size("terms").cast("long") * _BYTES_PER_QUERY_TERM
    spec = SearchSpec(LexicalSegment.load, WeightedQueries, k, least_score=1)
    query_blocks = repartition_by_weight(
        _compute_term_weights(queries, index),
        query_bytes + spec.leader_bytes,
        block_bytes,
    )
    ranked = rank_rows(index.drop("frequencies"), query_blocks, spec)
    return ranked.toDF("item_id", "rank", "doc_id", "score")


def _compute_corpus_stats(
    texts: DataFrame, config: Bm25Config
) -> tuple[int, int | None]:
    @F.arrow_udf("long")
    def count_terms(batch: pa.Array) -> pa.Array:
        chunks = iter_chunks(batch, config.segment_bytes)
        return pa.array(
            np.concatenate([split_terms(chunk).lengths for chunk in chunks])
        )

    doc_lengths = texts.select(count_terms("text").alias("n"))
    return tuple(doc_lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first())


def _compute_term_weights(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Compute IDF weights for each query's terms, reusing the segments' document frequencies."""
    lowercased = F.translate(sanitize_utf8("text"), ascii_uppercase, ascii_lowercase)
    terms = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    query_terms = materialize(
        queries.select(F.col("item_id").alias("query_id"), terms).distinct()
    )

    (n_documents,) = index.agg(F.sum(F.size(F.array_remove("sizes", 0)))).first()
    idf_ratio = F.lit(2 * (n_documents or 0) + 2) / (2 * F.sum("frequency") + 1)
    doc_freqs = index.select(F.inline(F.arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    weights = (
        splittable_join(doc_freqs, query_terms, ["term"], "left_semi")
        .groupBy("term")
        .agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight"))
    )
    return (
        join_totals(query_terms, weights, ["term"])
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    )

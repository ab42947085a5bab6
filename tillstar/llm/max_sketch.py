"""Lexical index segments, searched using hashed max-sketches (Bruch et al., 2023).

Each term is hashed to three buckets of its document's sketch, and each bucket stores the maximum
impact hashed to it. The minimum over a term's buckets is therefore an upper bound on its impact,
and the weighted sum of those bounds over a query's terms is an upper bound on the score. Documents
are scored exactly in descending order of bound until no remaining bound reaches the k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
    spans_to_indices,
)
from tillstar.llm.ranking import TopK

SEGMENT_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, terms array<string>, frequencies array<int>, "
    "postings binary, impacts binary, sketches binary"
)
MAX_IMPACT = 1_000_000

# Sketches quantize impacts to one byte, rounding up to a multiple of this step.
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], "u8"
)
# Maps term bytes to lowercase and delimiter bytes to zero.
_TERM_TRANSLATION_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()
_TERMS_PER_BATCH = 256
_LOOKUPS_PER_BATCH = 1 << 20


class TermBatch(NamedTuple):
    """The flattened terms of a batch of texts, including duplicates, and the term count per text."""

    values: pa.Array
    lengths: np.ndarray


def split_terms(texts: pa.Array) -> TermBatch:
    """Split texts on non-alphanumeric ASCII characters and lowercase A to Z."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8)
    in_term = np.concatenate([[False], data != 0, [False]])
    is_boundary = in_term[1:] != in_term[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_term[1:])
    ends = np.flatnonzero(is_boundary & in_term[:-1])
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_term[1:-1]]),
    ]
    values = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return TermBatch(values, np.diff(np.searchsorted(starts, offsets)))


class WeightedQueries:
    """The flattened ``terms`` and weights of a batch of queries, ordered by query."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        entries = pc.list_flatten(batch["terms"])
        encoded = pc.dictionary_encode(entries.field("term"))
        self.count = len(batch)
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.weights = entries.field("weight").to_numpy()
        self.owners = pc.list_parent_indices(batch["terms"]).to_numpy()


class _TermLookups(NamedTuple):
    """The query terms that occur in a segment, as segment-local term ids."""

    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class LexicalSegment:
    """An index segment: a group of documents with its own vocabulary.

    ``postings`` holds each document's distinct term ids in ascending order, ``sizes`` the number of
    postings per document, and ``impacts`` each posting's score contribution. ``sketches`` has one
    column per document, so looking up a term across all documents reads three rows.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    terms: pa.Array
    postings: np.ndarray
    impacts: np.ndarray
    sketches: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        terms: pa.Array,
        postings: np.ndarray,
        impacts: np.ndarray,
        cells_per_term: float,
    ) -> LexicalSegment:
        """Build a segment with a sketch width of ``cells_per_term`` times the mean of ``sizes``."""
        width = max(1, int(cells_per_term * sizes.mean()))
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        quantized_impacts = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
        sketches = np.zeros(width * len(sizes), np.uint8)
        for buckets in _hash_to_buckets(np.arange(len(terms)), width):
            np.maximum.at(
                sketches, doc_indices * width + buckets[postings], quantized_impacts
            )
        return cls(
            doc_ids, sizes, terms, postings, impacts, sketches.reshape(-1, width).T
        )

    @classmethod
    def load(cls, row: pa.StructScalar) -> LexicalSegment:
        """Deserialize a segment from a row produced by ``stored``."""
        doc_ids, sizes = (row[name].values.to_numpy() for name in ("doc_ids", "sizes"))
        postings, impacts = (
            np.frombuffer(row[name].as_buffer(), "<u4")
            for name in ("postings", "impacts")
        )
        sketches = np.frombuffer(row["sketches"].as_buffer(), np.uint8).reshape(
            -1, len(doc_ids)
        )
        return cls(doc_ids, sizes, row["terms"].values, postings, impacts, sketches)

    def stored(self) -> pa.RecordBatch:
        """Serialize to one ``SEGMENT_SCHEMA`` row, with document frequencies in ``frequencies``."""
        list_columns = {
            "doc_ids": self.doc_ids,
            "sizes": self.sizes,
            "terms": self.terms.cast(pa.string()),
            "frequencies": np.bincount(self.postings, minlength=len(self.terms)).astype(
                np.int32
            ),
        }
        binary_columns = {
            "postings": self.postings.astype("<u4"),
            "impacts": self.impacts.astype("<u4"),
            "sketches": self.sketches,
        }
        return pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
            | {name: [values.tobytes()] for name, values in binary_columns.items()}
        )

    def search(self, queries: WeightedQueries, top_k: TopK) -> None:
        """Rescore each query's candidates by descending bound, in batches that double in size."""
        lookups = self._lookups(queries)
        all_bounds = self._upper_bounds(lookups, queries.count)
        query_indices, doc_indices = np.nonzero(all_bounds >= top_k.thresholds[:, None])
        bounds = all_bounds[query_indices, doc_indices]
        pending = np.lexsort((-bounds, query_indices))
        batch_size = top_k.k
        while len(pending):
            in_batch = positions_within_runs(query_indices[pending]) < batch_size
            batch = pending[in_batch]
            pending = pending[~in_batch]
            scores = self._exact_scores(
                lookups, query_indices[batch], doc_indices[batch]
            )
            top_k.offer(query_indices[batch], self.doc_ids[doc_indices[batch]], scores)
            pending = pending[
                bounds[pending] >= top_k.thresholds[query_indices[pending]]
            ]
            batch_size *= 2

    def _lookups(self, queries: WeightedQueries) -> _TermLookups:
        codes = pc.index_in(self.terms, queries.vocabulary).fill_null(-1).to_numpy()
        shared_term_ids = np.flatnonzero(codes >= 0)
        code_to_term_id = np.full(len(queries.vocabulary), -1)
        code_to_term_id[codes[shared_term_ids]] = shared_term_ids
        term_ids = code_to_term_id[queries.codes]
        in_segment = term_ids >= 0
        return _TermLookups(
            queries.owners[in_segment],
            term_ids[in_segment],
            queries.weights[in_segment],
        )

    def _upper_bounds(self, lookups: _TermLookups, n_queries: int) -> np.ndarray:
        """Bound the score of each query-document pair. The integer sums are exact in float64."""
        quantized_bounds = np.zeros((n_queries, len(self.doc_ids)))
        for start in range(0, len(lookups.terms), _TERMS_PER_BATCH):
            query_indices, term_ids, weights = (
                field[start : start + _TERMS_PER_BATCH] for field in lookups
            )
            impact_bounds = self.sketches[
                _hash_to_buckets(term_ids, len(self.sketches))
            ].min(axis=0)
            weight_matrix = np.zeros(
                (query_indices[-1] - query_indices[0] + 1, len(term_ids))
            )
            weight_matrix[
                query_indices - query_indices[0], np.arange(len(term_ids))
            ] = weights
            quantized_bounds[
                query_indices[0] : query_indices[-1] + 1
            ] += weight_matrix @ impact_bounds.astype(np.float64)
        return quantized_bounds.astype(np.int64) * _QUANTIZATION_STEP

    def _exact_scores(
        self, lookups: _TermLookups, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        starts = np.searchsorted(lookups.owners, query_indices)
        counts = np.searchsorted(lookups.owners, query_indices, "right") - starts
        scores = np.zeros(len(query_indices), np.int64)
        batch_size = max(1, _LOOKUPS_PER_BATCH // counts.max())
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(query_indices), batch_size)
        ):
            lookup_indices = spans_to_indices(starts[batch], counts[batch])
            lookup_keys = (
                np.repeat(doc_indices[batch] << 32, counts[batch])
                + lookups.terms[lookup_indices]
            )
            positions = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            term_scores = (
                lookups.weights[lookup_indices]
                * self.impacts[positions]
                * (self._keys[positions] == lookup_keys)
            )
            scores[batch] = np.add.reduceat(
                term_scores, lengths_to_offsets(counts[batch])[:-1]
            )
        return scores

    @cached_property
    def _keys(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)) << 32, self.sizes) + self.postings


def _hash_to_buckets(term_ids: np.ndarray, width: int) -> np.ndarray:
    hashes = (term_ids.astype(np.uint64) + 1) * _HASH_MULTIPLIERS
    hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIERS[::-1] >> 32
    return (hashes * width >> 32).astype(np.int64)

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_df, with_conflicting_columns
from tillstar.llm import bit_slices, queries
from tillstar.llm.ranking import TopK
from tillstar.llm.vector_search import (
    VectorQueries,
    VectorSegment,
    build_vector_index,
    quantize_embeddings,
    search_vector_index,
)


def brute_force_top_k(rows, query_rows, k=10, skip_own=True):
    def quantize_valid_vectors(pairs):
        return [
            (vec_id, [math.floor(1024 * x) for x in vector])
            for vec_id, vector in pairs
            if vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    ranking = []
    candidates = quantize_valid_vectors(rows)
    for query_id, query in dict(quantize_valid_vectors(query_rows)).items():
        scored = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own
        ]
        scored.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        ranking += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return Counter(ranking)


def search(spark, rows, query_rows, shape=(), **options):
    def make_quantized_df(pairs):
        embeddings = make_df(spark, pairs, "vec_id long, embedding array<double>")
        return with_conflicting_columns(
            quantize_embeddings(with_conflicting_columns(embeddings))
        )

    index = build_vector_index(make_quantized_df(rows), *shape)
    return Counter(
        map(
            tuple,
            search_vector_index(
                index, make_quantized_df(query_rows), **options
            ).collect(),
        )
    )


def decode_bit_slices(slices, n_rows):
    bits = np.unpackbits(slices.view(np.uint8), axis=-1, bitorder="little")[
        ..., :n_rows
    ]
    return sum(
        plane.astype(np.int64) << bit_index for bit_index, plane in enumerate(bits)
    )


@settings(max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(1, 150), st.integers(1, 5), st.integers(0, 12)
)
def test_bit_sliced_arithmetic_matches_integer_arithmetic(
    seed, n_rows, n_octets, weight_bits
):
    rng = np.random.default_rng(seed)
    attributes = rng.integers(0, 16, (8 * n_octets, n_rows))
    weights = rng.integers(-(1 << weight_bits), 1 << weight_bits, (3, 8 * n_octets))
    sums = bit_slices.subset_sums(bit_slices.to_bit_slices(attributes, 4))
    score_slices = bit_slices.weighted_sums(sums, weights)
    scores = decode_bit_slices(score_slices, n_rows)
    assert not np.ptp(scores - weights @ attributes, axis=1).any()

    is_candidate = rng.random(scores.shape) < 0.8
    candidate_bitmaps = bit_slices.to_bitmaps(is_candidate)
    thresholds = bit_slices.kth_largest(score_slices, candidate_bitmaps, 5)
    assert thresholds.tolist() == [
        sorted([*row[mask], *[0] * 5])[-5] for row, mask in zip(scores, is_candidate)
    ]
    hit_indices = bit_slices.find_set_bits(
        bit_slices.threshold_mask(score_slices, candidate_bitmaps, thresholds)
    )
    assert np.array_equal(
        hit_indices, np.nonzero(is_candidate & (scores >= thresholds[:, None]))
    )


def test_sample_data_ranking_matches_sql(spark, chain_folder):
    actual = queries.nearest_vectors(spark, chain_folder)
    assert_matches_sql(actual, chain_folder, queries.NEAREST_VECTORS_SQL)


@pytest.mark.parametrize(
    "shape, options",
    [((), {}), ((2, 1000), {"k": 3, "skip_own": False}), ((16, 5000), {"k": 500})],
)
def test_edge_cases_and_ties_match_brute_force(spark, shape, options):
    rng = np.random.default_rng(5)
    rows = list(enumerate(rng.normal(0, 0.2, (300, 21)).tolist()))
    rows += [(2000 - i, rows[7][1]) for i in range(100)]
    edge_cases = [
        None,
        [],
        [0.0] * 21,
        [None, 1.0],
        [math.nan],
        [-math.inf, 1.0],
        [-1e-9],
        [9000.0, -7.5],
    ]
    rows += [
        *enumerate(edge_cases, 300),
        (400, [0.01] * 3000),
        (None, rows[7][1]),
        rows[14],
        (-3, [1.0]),
    ]
    query_rows = [*rows[:21:7], *rows[-12:]]
    actual = search(spark, rows, query_rows, shape, block_bytes=100_000, **options)
    assert actual == brute_force_top_k(rows, query_rows, **options)


@pytest.mark.parametrize("n_rows, n_asked", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_results_without_queries_or_candidates(spark, n_rows, n_asked):
    assert not search(spark, [(1, [1.0])] * n_rows, [(1, [1.0])] * n_asked)


def test_large_components_are_exact_unless_scores_overflow(spark):
    rows = [
        (0, [1e15, -3.0]),
        *((n, [n / 1024 - 0.003, 1000.0 * n]) for n in range(1, 7)),
    ]
    assert search(spark, rows, rows, k=2) == brute_force_top_k(rows, rows, k=2)
    for overflow_rows in ([(1, [1e30])], [(1, [1e8]), (2, [1e8])]):
        with pytest.raises(Exception, match="smaller scale"):
            search(spark, overflow_rows, overflow_rows)


def test_segment_search_prunes_most_candidates(monkeypatch):
    vectors = np.floor(np.random.default_rng(1).normal(0, 128, (4096, 64))).astype(
        np.int64
    )
    query_batch = pa.record_batch(
        {"query_id": range(20), "vector": vectors[:20].tolist()}
    )
    top_k, offered = TopK(20, 10, 0), []
    monkeypatch.setattr(
        top_k, "offer", lambda query_indices, *_: offered.extend(query_indices)
    )
    VectorSegment.build(np.arange(4096), vectors, 8).search(
        VectorQueries(query_batch, True), top_k
    )
    assert 20 * 10 <= len(offered) < 20 * 50

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.lexical_search import (
    TERM_PATTERN,
    Bm25Config,
    build_lexical_index,
    search_lexical_index,
)
from tillstar.llm.max_sketch import WeightedQueries, split_terms
from tillstar.llm.ranking import TopK


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(rows, items, k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms, ranking = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        norm = 100 - b + b * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        doc_scores = [
            (doc_id, score(terms, counts)) for doc_id, counts in doc_term_counts
        ]
        doc_scores.sort(
            key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0])
        )
        ranking += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(doc_scores[:k], 1)
            if hit[1] > 0
        ]
    return Counter(ranking)


def search(spark, rows, items, scoring=Bm25Config(), **options):
    index = build_lexical_index(
        with_conflicting_columns(make_documents_df(spark, rows)), scoring
    )
    queries_df = with_conflicting_columns(
        make_df(spark, items, "item_id long, text string")
    )
    return Counter(
        map(tuple, search_lexical_index(index, queries_df, **options).collect())
    )


def test_split_terms_matches_term_pattern():
    texts = [*EDGE_CASE_TEXTS, "a", "b", "", "c_d e-f@G`h{i\x7fj/0:9", "end"]
    actual = split_terms(pa.array(texts)[1:])
    assert actual.values.to_pylist() == [
        term for text in texts[1:] for term in extract_terms(text)
    ]
    assert actual.lengths.tolist() == [len(extract_terms(text)) for text in texts[1:]]


def test_sample_ranking_matches_sql(spark, chain_folder):
    result_df = queries.best_documents(spark, chain_folder)
    assert_matches_sql(result_df, chain_folder, queries.BEST_DOCUMENTS_SQL)


@pytest.mark.parametrize(
    "scoring, block_bytes",
    [
        (Bm25Config(), 1 << 30),
        (Bm25Config(12, 75, segment_bytes=2000, cells_per_term=0.2), 400_000),
    ],
)
def test_edge_cases_ties_and_long_texts_match_brute_force(spark, scoring, block_bytes):
    long_text = generate_text(1, 60_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                *(generate_text(seed, 5 + seed) for seed in range(80)),
            ]
        )
    )
    rows += [(900 - copy, generate_text(7, 12)) for copy in range(30)]
    rows += [
        (None, generate_text(8, 13)),
        (-5, "one"),
        (-5, "one"),
        (2**62, "x" * 100_000),
    ]
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(7, 12),
                generate_text(8, 13),
                long_text[:200_000],
                "new",
            ]
        )
    )
    items += [
        (None, "ONE one"),
        (50, generate_text(9, 4)),
        (50, generate_text(10, 4)),
        (51, "x" * 100_000),
    ] * 2
    expected = brute_force_bm25(rows, items, 7, scoring.k1_tenths, scoring.b_percent)
    assert search(spark, rows, items, scoring, k=7, block_bytes=block_bytes) == expected


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    rows = [(doc_id, "the" if doc_id else "the end") for doc_id in range(600)]
    items = [(1, "the"), (2, "the end")]
    assert search(spark, rows, items) == brute_force_bm25(rows, items)
    assert [hit[:3] for hit in brute_force_bm25(rows, items)] == [(2, 1, 0)]


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_hits_without_documents_queries_or_terms(spark, rows, items):
    assert not search(spark, rows, items)


def test_persisted_index_supports_string_item_ids(spark, tmp_path):
    path = str(tmp_path / "index")
    build_lexical_index(
        make_documents_df(spark, [(1, "red fox"), (2, "hen")])
    ).write.parquet(path)
    queries_df = make_df(spark, [("first", "Fox!")], "item_id string, text string")
    (hit,) = search_lexical_index(spark.read.parquet(path), queries_df).collect()
    assert hit[:3] == ("first", 1, 1)


def test_score_bounds_prune_most_documents_before_exact_scoring(monkeypatch):
    texts = [
        f"{generate_text(seed % 100, 20)} {generate_text(seed + 100, 130)}"
        for seed in range(1000)
    ]
    segment = Bm25Config().segment(np.arange(1000), pa.array(texts), 1000, 150_000)
    query_terms = [
        [
            {"term": term, "weight": len(term) ** 2}
            for term in set(extract_terms(text)[:20])
        ]
        for text in texts[:50]
    ]
    top_k = TopK(len(query_terms), 10, 1)
    candidates = []
    original_offer = top_k.offer
    monkeypatch.setattr(
        top_k,
        "offer",
        lambda *hits: (candidates.extend(hits[0]), original_offer(*hits)),
    )
    segment.search(WeightedQueries(pa.record_batch({"terms": query_terms})), top_k)
    assert np.array_equal(top_k.ids % 100, np.repeat(range(50), 10))
    assert len(candidates) < 0.05 * len(texts) * len(query_terms)

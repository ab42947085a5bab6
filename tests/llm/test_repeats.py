from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.anchors import split_into_passages
from tillstar.llm.batches import flatten_bytes
from tillstar.llm.repeat_tasks import Routing, emit_anchor_entries
from tillstar.llm.repeats import remove_repeated_passages
from tillstar.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def brute_force_remove_repeats(rows, window=50):
    bodies = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank_by_ngram = {}
    for rank, (_, body) in zip(ranks, bodies):
        for start in range(len(body) - window + 1):
            ngram = body[start : start + window]
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for rank, (doc_id, body) in zip(ranks, bodies):
        removal_mask = bytearray(len(body))
        for start in range(len(body) - window + 1):
            if min_rank_by_ngram[body[start : start + window]] < rank:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(body), spans, bytes(
            byte for byte, is_removed in zip(body, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window=50, **options):
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeated_passages(input_df, window, **options)
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, window))


@settings(max_examples=300)
@given(st.binary() | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes))
@example(b"abaababaabaababaababaabaababaabaab" * 20)
@example(generate_text(1, 800).encode())
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffixes])
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


@pytest.mark.parametrize("highest", [1, 3, 255, 70_000])
def test_suffix_array_handles_long_repeats_and_large_alphabets(highest):
    rng = random.Random(highest)
    for _ in range(40):
        sorted_runs = [
            sorted(rng.choices(range(highest + 1), k=size)) for size in (1, 2, 7, 8, 30)
        ]
        sampled_runs = rng.choices(sorted_runs, k=rng.randint(1, 40))
        symbols = [symbol for run in sampled_runs for symbol in run] + [
            0
        ] * rng.randint(0, 9)
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert build_suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("window", [1, 5, 8, 13, 50])
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(window):
    texts = [
        text.encode()
        for text in [
            "",
            generate_text(1, 6000),
            "a" * 99,
            "b",
            generate_text(1, 6000)[7:],
            "",
        ]
    ]
    anchors, positions = {}, []
    for anchor, text_index, start, count in zip(
        *split_into_passages(*flatten_bytes(pa.array(texts)), window)
    ):
        for offset in range(start, start + count):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + window], anchor)
                == anchor
            )
            positions.append((text_index, offset))
    starts = (range(len(text) - window + 1) for text in texts)
    assert positions == [
        (text_index, offset)
        for text_index, offsets in enumerate(starts)
        for offset in offsets
    ]


def test_sample_matches_brute_force(spark, tiny_folder, sample_texts):
    assert sorted(queries.repeated_passages(spark, tiny_folder).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            list(sample_texts.items())
        )
    )


def test_boundaries_and_edge_cases_match_brute_force(spark):
    digits = "0123456789" * 5
    letters = "".join(map(chr, range(65, 115)))
    long_text = generate_text(9, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"<{digits}>",
        f"[{digits[:49]}]",
        digits,
        letters[:25],
        letters[25:],
        f"{letters} {letters}",
        digits + letters,
        f"{digits}-{letters}",
        f"é{'ß' * 30}é",
        f"©{'ß' * 30}è",
        "z" * 3000,
        "z" * 60,
        long_text,
        long_text[1000:150_000] + generate_text(3, 20) + long_text[:300],
    ]
    duplicate_text = generate_text(1, 30)
    rows = [
        *enumerate(texts),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, duplicate_text + "!"),
        (99, duplicate_text),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (None, duplicate_text),
            (None, generate_text(2, 30)),
            (None, generate_text(2, 30)),
        ],
    )


@pytest.mark.parametrize(
    ("buckets", "hops"), [(1, 1), (40, 1), (60_000, 2), (8_000_000, 3)]
)
def test_fan_out_bounds_rows_per_batch_for_any_bucket_count(buckets, hops):
    bodies = [generate_text(seed, 500).encode() for seed in range(40)]
    routing = Routing.reaching(buckets, 256)
    (output_batch,) = emit_anchor_entries(
        [pa.record_batch({"text_id": range(40), "body": bodies})], 50, routing
    )
    assert routing.hops == hops and routing.buckets >= buckets
    assert len(output_batch) == routing.fan_out <= 256


@pytest.mark.parametrize(("window", "fan_out"), [(12, 256), (50, 256), (50, 2)])
def test_small_shards_with_frequent_phrase_match_brute_force(
    spark, like_a_cluster, window, fan_out
):
    rng = random.Random(window)
    phrase = generate_text(0, 7)
    rows = [
        (
            doc_id,
            f"{generate_text(rng.randrange(60), 5)} {phrase} {generate_text(rng.randrange(60), 5)}",
        )
        for doc_id in rng.sample(range(1000), 400)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=4096, fan_out=fan_out)


def test_span_removal_does_not_shuffle_documents(spark, like_a_cluster):
    text = generate_text(1, 40)
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, text), (2, f"{text}!"), (3, text)])
    )
    assert [row.kept for row in sorted(result_df.collect())] == [
        text.encode(),
        b"!",
        b"",
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_and_no_repeats(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40))]
    )

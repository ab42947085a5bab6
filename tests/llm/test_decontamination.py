from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.running import get_physical_plan, recorded_plans
from tillstar.llm import queries
from tillstar.llm.containment import (
    ContainmentIndex,
    TokenizedTexts,
    compute_signatures,
)
from tillstar.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)


def split_words(text):
    return re.findall(r"[ぁ-鿿]|[^\W_ぁ-鿿]+", (text or "").lower())


def shingles(words, width):
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_matches(text, items):
    get_text_shingles = cache(partial(shingles, split_words(text)))
    scores = []
    for item_id, item in items:
        if width := min(5, len(words := split_words(item))):
            item_shingles = shingles(words, width)
            scores.append(
                (
                    item_id,
                    len(item_shingles & get_text_shingles(width)) / len(item_shingles),
                )
            )
    return sorted(
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    )


def build_index(items):
    return ContainmentIndex(
        compute_signatures(pa.array(items), ContaminationRule()), ContaminationRule()
    )


def search_and_verify(index, items, texts):
    actual = sorted(index.search(TokenizedTexts(pa.array(texts))))
    expected_per_text = (brute_force_matches(text, enumerate(items)) for text in texts)
    assert actual == [
        (n, *match) for n, matches in enumerate(expected_per_text) for match in matches
    ]
    return actual


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def test_search_matches_brute_force_across_item_sizes():
    rng = random.Random(1)
    items = [
        generate_text(seed, size)
        for seed, size in enumerate([5, 6, 9, 12, 19, 20, 36, 70, 400] * 4)
    ]
    texts = []
    for seed in range(200):
        words = rng.choice(items).split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        # Overlap the halves so that no shingle is lost when filler separates them.
        middle = len(words) // 2
        filler = generate_text(1000 + seed, rng.choice([0, 3, 50, 3000]))
        texts.append(" ".join([*words[middle:], filler, *words[: middle + 4]]))
    assert 100 < len(search_and_verify(build_index(items), items, texts)) < 200


def test_finds_short_and_cjk_items_in_long_texts():
    question = "下列哪一项是光合作用的主要产物？"
    filler = generate_text(1, 5000)
    items = [
        "Xylophone",
        "Define entropy.",
        "What is love?",
        "Who wrote Finnegans Wake?",
        question,
    ]
    items += ["東京", "これはペンですか", "?!", "GDP增长率是多少"]
    texts = [*items, *(f"{filler} 今天{item}我们 {filler}" for item in items)]
    texts += [
        f"考试{question[:-2]}",
        question[:8],
        "Who wrote",
        "Finnegans Wake",
        "xylophones 京東",
    ]
    matches = search_and_verify(build_index(items), items, texts)
    assert Counter(item_id for _, item_id, _ in matches) == dict.fromkeys(
        [0, 1, 2, 3, 5, 6, 8], 2
    ) | {4: 3}


@pytest.mark.parametrize("own_words", [2, 12])
def test_common_prefix_alone_produces_no_candidates(own_words):
    prefix = "which of the following is the best"
    items = [
        " ".join([prefix, *(f"w{n}x{i}" for i in range(own_words))])
        for n in range(10_000)
    ]
    texts = [
        f"{generate_text(seed, 80)} {prefix} {generate_text(seed + 50, 80)}"
        for seed in range(50)
    ]
    texts += [f"{texts[0]} {items[77]}", items[4321].rpartition(" ")[0]]
    index = build_index(items)
    assert (
        sum(
            len(candidates)
            for *_, candidates in index.candidates(TokenizedTexts(pa.array(texts)))
        )
        == 2
    )
    assert len(search_and_verify(index, items, texts[-3:])) == 2


def test_search_matches_brute_force_for_items_with_shared_phrases():
    rng = random.Random(2)
    phrases = [generate_text(seed, 7) for seed in range(6)]
    items = [" ".join(rng.choices(phrases, k=rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choices(phrases, k=size)) for size in range(12)]
    assert len(search_and_verify(build_index(items), items, texts)) > 300


def test_sample_matches_brute_force(spark, tiny_folder, sample_texts):
    benchmark_rows = pq.read_table(f"{tiny_folder}/benchmark.parquet").to_pylist()
    items = [(row["item_id"], row["text"]) for row in benchmark_rows]
    rows = queries.contamination_report(spark, tiny_folder).collect()
    assert {row.doc_id: row.matches for row in rows} == {
        doc_id: brute_force_matches(text, items)
        for doc_id, text in sample_texts.items()
    }
    assert any(row.contaminated for row in rows)
    assert all(row.contaminated == bool(row.matches) for row in rows)


def test_threshold_normalization_and_edge_case_rows(spark):
    item = generate_text(1, 14)
    null_id_item = generate_text(2, 20)
    words = item.split()
    expected = {
        " ".join(words[:12]): [(1, 0.8)],
        " ".join(words[:11]): [],
        "“" + "”,\n“".join(words).upper() + "”": [(1, 1.0)],
        f"{generate_text(3, 150_000)} {item} {null_id_item}": [(None, 1.0), (1, 1.0)],
        **{text: [] for text in EDGE_CASE_TEXTS},
        "Two WORDS": [(4, 1.0)],
    }
    benchmark = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    rows = [*enumerate(expected), (0, " ".join(words[:12])), (None, "one")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark = with_conflicting_columns(make_benchmark_df(spark, benchmark))

    result = find_contamination(docs_df, benchmark).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert all(row.matches == expected[row.text] for row in result)
    clean_rows = drop_contaminated(docs_df, benchmark).collect()
    assert Counter(clean_rows) == Counter(
        row for row in docs_df.collect() if not expected[row.text]
    )


def test_searches_large_benchmark_in_blocks_without_shuffling_documents(spark):
    items = [(seed, generate_text(seed, 20)) for seed in range(7)]
    rows = [
        (n, f"{items[n][1]} {generate_text(99, 30)} {items[-n][1]}") for n in range(7)
    ]
    rule = ContaminationRule(block_bytes=4000)
    with recorded_plans() as write_plans:
        result_df = find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
        )
    assert [row.matches for row in result_df.collect()] == [
        brute_force_matches(row[1], items) for row in rows
    ]
    assert "doc_id" not in "".join(write_plans) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == rows
    )

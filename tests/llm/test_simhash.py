from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.running import get_physical_plan, recorded_plans
from tillstar.llm import queries
from tillstar.llm.components import find_component_roots
from tillstar.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillstar.llm.storage import read_table

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - 2, bool(words)))
    shingles = Counter(" ".join(words[start : start + 3]) for start in starts)
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


def signed(value):
    return value - (value >> 63 << 64)


def test_sample_matches_brute_force(spark, tiny_folder, sample_texts):
    rows = queries.near_duplicates(spark, tiny_folder).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == reference_duplicate_groups(list(sample_texts.items()))


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    near_duplicates = [
        f"{generate_text(1, 300)} {generate_text(seed, 4)}" for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a tie of four",
        (generate_text(2, 70) + " ") * 1000,
        *near_duplicates,
    ]
    id_edge_cases = [
        (1, "one"),
        (None, "one"),
        (None, generate_text(3, 30)),
        (1, generate_text(4, 30)),
    ]
    rows = [*enumerate(texts, -3), *id_edge_cases]
    result = group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == reference_duplicate_groups(rows)
    assert len({row.component_id for row in result}) < len(
        {row.fingerprint for row in result}
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 40), (3, 256)]
)
def test_blocking_finds_all_pairs_in_skewed_buckets(spark, distance, bucket_size):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(500)
    }
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert set(
        find_similar_pairs(fingerprints_df, distance, bucket_size).collect()
    ) == {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 560)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    roots = find_component_roots(
        make_df(spark, edges, "left long, right long")
    ).collect()
    assert sorted(roots) == [
        (2, 1),
        *((node, 100) for node in range(101, 140)),
        *((node, 500) for node in [*range(501, 560), 999]),
    ]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (8, None), (8, ""), (9, " ")]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    result = deduplicated_df.collect()
    assert Counter((row.doc_id, row.text or "") for row in result) == Counter(
        [(3, text_a), (3, text_b), (None, text_c), (8, "")]
    )
    assert {value for row in result for value in row[2:]} == {"theirs"}


def test_documents_are_shuffled_at_most_once(
    spark, like_a_cluster, tiny_folder, sample_texts
):
    with recorded_plans() as write_plans:
        deduplicated_df = drop_near_duplicates(
            read_table(spark, tiny_folder, "documents")
        )
    expected_ids = {
        component_id
        for *_, component_id in reference_duplicate_groups(list(sample_texts.items()))
    }
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        expected_ids
    )
    assert not any(
        "Exchange" in plan for plan in write_plans if "documents.parquet" in plan
    )
    # One exchange for the documents and one for the list of duplicates to drop.
    assert get_physical_plan(deduplicated_df).count(
        "Exchange"
    ) == 2 and "Window" not in get_physical_plan(deduplicated_df)


def test_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []

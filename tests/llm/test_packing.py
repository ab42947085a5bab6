from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df, with_conflicting_columns
from tillstar.llm import queries
from tillstar.llm.best_fit import best_fit_decreasing
from tillstar.llm.packing import read_packed_sequences, write_packed_sequences


def make_encoded_df(spark, rows):
    df = with_conflicting_columns(make_df(spark, rows, "doc_id long, own array<int>"))
    return df.withColumn("ids", df.own)


def extract_segments(sequences_df, length, pad_id=0):
    """Validate each sequence's layout and yield (doc_id, offset, token ids) for each segment."""
    for row in sequences_df.toArrow().to_pylist():
        ids = row["input_ids"]
        positions = row["position_ids"]
        n_tokens = row["n_tokens"]
        assert len(ids) == len(positions) == length
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, n_tokens)
        assert ids[n_tokens:] == [pad_id] * (length - n_tokens)
        segments = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in segments:
            assert positions[start:end] == list(range(end - start))
            yield doc_id, offset, tuple(ids[start:end])


@settings(max_examples=200)
@given(st.data(), st.integers(1, 70))
def test_best_fit_tree_search_matches_linear_search(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in expected_loads if load + size <= capacity]
        if candidate_loads:
            expected_loads.remove(max(candidate_loads))
        expected_loads.append(max(candidate_loads, default=0) + size)

    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    actual_loads = Counter()
    for bin_id, offset, size in sorted(zip(bins, offsets, sizes)):
        assert offset == actual_loads[bin_id]
        actual_loads[bin_id] += size
    assert sorted(actual_loads.values()) == sorted(expected_loads)


@pytest.mark.parametrize("vocabulary", [65_536, 65_537])
def test_edge_case_documents_round_trip(spark, tmp_path, vocabulary):
    rng = random.Random(1)
    sizes = [1, 15, 16, 17, 32, 33, 8, 8, 8, 5000, *rng.choices(range(1, 40), k=60)]
    rows = [
        (doc_id, rng.choices(range(vocabulary), k=size))
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[3], (None, [vocabulary - 1, 0]), (-1, []), (-2, None)]
    output_dir = str(tmp_path / "odd folder [1]")
    manifest_df = write_packed_sequences(
        make_encoded_df(spark, rows), output_dir, vocabulary, 16, 7, 300
    )
    manifest = manifest_df.collect()

    assert Counter(
        extract_segments(read_packed_sequences(spark, output_dir), 16, pad_id=7)
    ) == Counter(
        (doc_id, start, tuple(ids[start : start + 16]))
        for doc_id, ids in rows
        for start in range(0, len(ids or ()), 16)
    )
    assert len(manifest) > 3
    assert sum(shard.n_tokens for shard in manifest) == sum(
        len(ids or ()) for _, ids in rows
    )
    matrix = np.load(f"{output_dir}/{manifest[0].shard}.ids.npy", mmap_mode="r")
    assert matrix.shape == (manifest[0].n_sequences, 16)
    assert matrix.itemsize == (2 if vocabulary == 65_536 else 4)


def test_reads_only_committed_shards_and_does_not_overwrite_output(spark, tmp_path):
    encoded_df = make_encoded_df(spark, [(1, [5, 6, 7])])
    [shard] = write_packed_sequences(encoded_df, str(tmp_path), 10, length=4).collect()
    for suffix in (".ids.npy", ".layout.npz"):
        shutil.copy(
            tmp_path / f"{shard.shard}{suffix}", tmp_path / f"lost-attempt{suffix}"
        )
    assert list(extract_segments(read_packed_sequences(spark, str(tmp_path)), 4)) == [
        (1, 0, (5, 6, 7))
    ]
    with pytest.raises(FileExistsError):
        write_packed_sequences(encoded_df, str(tmp_path), 10)


def test_failed_job_commits_nothing_and_can_be_retried(spark, tmp_path):
    rows = [(doc_id, [doc_id] * 4) for doc_id in range(8)]
    invalid_df = make_encoded_df(spark, [*rows, (9, [70_000])]).coalesce(1)
    with pytest.raises(Exception, match="does not fit"):
        write_packed_sequences(invalid_df, str(tmp_path), 10, length=4, shard_tokens=8)
    assert list(tmp_path.glob("*.ids.npy"))
    with pytest.raises(FileNotFoundError, match="no finished output"):
        read_packed_sequences(spark, str(tmp_path))

    write_packed_sequences(make_encoded_df(spark, rows), str(tmp_path), 10, length=4)
    segments = extract_segments(read_packed_sequences(spark, str(tmp_path)), 4)
    assert sorted(segments) == [(doc_id, 0, tuple(ids)) for doc_id, ids in rows]


def test_rejects_token_id_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit"):
        write_packed_sequences(
            make_encoded_df(spark, [(1, [70_000])]), str(tmp_path), 32_000
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_input_without_tokens_produces_no_sequences(spark, tmp_path, rows):
    assert (
        write_packed_sequences(
            make_encoded_df(spark, rows), str(tmp_path), 10
        ).collect()
        == []
    )
    assert read_packed_sequences(spark, str(tmp_path)).collect() == []


def test_sample_packing_is_lossless_and_dense(
    spark, tiny_folder, sample_texts, library
):
    sequences_df = queries.packed_sequences(spark, tiny_folder)
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(extract_segments(sequences_df, 4096)):
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {
        doc_id: library.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in sample_texts.items()
    }
    assert sequences_df.count() <= sum(map(len, ids_by_doc.values())) // 4096 + 2

from __future__ import annotations

import hashlib
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.piece_merging import merge_by_queue, merge_in_rounds
from tillstar.llm.piece_model import load_piece_model
from tillstar.llm.tokenization import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)

TEXTS = st.lists(st.text() | st.text("aeinst ▁\n.=-é", max_size=80), max_size=12)


@settings(max_examples=150)
@given(TEXTS, st.booleans())
def test_encoding_matches_sentencepiece(model, library, texts, add_special_tokens):
    ids = encode_texts(model, pa.array(texts, pa.string()), add_special_tokens)
    expected = [
        library.encode(text, add_bos=add_special_tokens, add_eos=add_special_tokens)
        for text in texts
    ]
    assert ids.to_pylist() == expected


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12), max_size=6
    )
)
def test_decoding_matches_sentencepiece(model, library, id_lists):
    decoded = decode_ids(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "the", "中文"])
@pytest.mark.parametrize("count", [17, 511, 513, 20_001])
def test_ties_in_long_runs_merge_leftmost_first(model, library, unit, count):
    text = unit * count + "x"
    assert encode_texts(model, pa.array([text]), False).to_pylist() == [
        library.encode(text)
    ]


def test_merge_by_queue_matches_merge_in_rounds(model):
    words = [" " + word for word in generate_text(1, 300).split()] + [" " * 40, "x"]
    symbols = model.symbol_of_code_point[[ord(char) for word in words for char in word]]
    lengths = np.array([len(word) for word in words])
    queue_result = merge_by_queue(model, symbols, lengths)
    assert queue_result.tolist() == merge_in_rounds(model, symbols, lengths).tolist()


def test_encodes_and_decodes_edge_cases(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 700_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    result = decode_documents(encoded_df, model).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert row["ids"] == library.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_empty_table_and_null_id_array(spark, model):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    assert (
        decode_documents(make_df(spark, [(None,)], "ids array<int>"), model)
        .first()
        .decoded
        == ""
    )


@pytest.mark.parametrize("ids", [[-1], [32_000], [None]])
def test_rejects_invalid_token_ids(model, ids):
    with pytest.raises(ValueError):
        decode_ids(model, pa.array([ids], pa.list_(pa.int32())))


def test_rejects_non_bpe_models(model_path, tmp_path):
    # Append a second trainer spec to override the model type with unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_path.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE model type"):
        load_piece_model(tmp_path / "unigram.model")


def test_sample_round_trip_matches_sentencepiece(
    spark, tiny_folder, sample_texts, library
):
    def compute_expected(text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    rows = queries.token_round_trip(spark, tiny_folder).collect()
    assert sorted(rows) == sorted(
        (doc_id, *compute_expected(text)) for doc_id, text in sample_texts.items()
    )

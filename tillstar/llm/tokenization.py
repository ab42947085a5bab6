"""Shuffle-free SentencePiece encoding and decoding for DataFrames."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_size,
    iter_chunks,
)
from tillstar.llm.columns import sanitize_utf8
from tillstar.llm.piece_merging import encode_words
from tillstar.llm.piece_model import CONTROL_SURFACE, SPACE_MARK, PieceModel

_VERIFICATION_SCHEMA = (
    "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trips boolean"
)
_BYTES_PER_BATCH = 9 << 19
_WORD_BYTES_PER_BATCH = 1 << 17
_TOKENS_PER_BATCH = 1 << 19
_CONTROL_MARKER = CONTROL_SURFACE.decode(errors="surrogateescape")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, model: PieceModel, add_bos_eos: bool = True
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, matching the SentencePiece library's output.

    ``add_bos_eos`` wraps each sequence in the model's BOS and EOS ids. Null text is treated as an
    empty string, which produces no other tokens. Long texts are never truncated. Rows are encoded
    independently, so duplicates are preserved, other columns pass through unchanged, and empty
    input returns an empty DataFrame. An existing ``ids`` column is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode_texts(model, texts, add_bos_eos) for texts in _split_batches(batches)
        )

    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("ids", encode_udf(sanitize_utf8("text")))


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` like the SentencePiece library, adding or replacing the ``decoded`` column.

    Control tokens are dropped, each invalid UTF-8 byte becomes U+FFFD, and a null list decodes to
    an empty string. Null or out-of-vocabulary ids raise an error.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_in_batches(model, ids)

    limit_arrow_batch_size(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def encode_and_verify(
    documents: DataFrame, model: PieceModel, with_ids: bool = True
) -> DataFrame:
    """Encode each text with BOS and EOS ids and verify that it round-trips, in a single pass.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, round_trips``, plus ``ids`` if
    ``with_ids`` is set. The hex digests cover the ids as little-endian uint32 values and the
    decoded UTF-8 bytes, respectively. Rows are handled as in ``encode_documents``, except that
    other columns are dropped.
    """

    @F.arrow_udf(
        f"{_VERIFICATION_SCHEMA}, ids array<int>" if with_ids else _VERIFICATION_SCHEMA
    )
    def verify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _split_batches(batches):
            ids = encode_texts(model, texts)
            decoded, (flat_ids, offsets) = _decode_in_batches(
                model, ids
            ), flatten_lists(ids)
            fields = {
                "n_tokens": np.diff(offsets),
                "ids_sha256": _hash_rows(flat_ids.astype("<u4"), offsets),
                "decoded_sha256": _hash_rows(*flatten_bytes(decoded)),
                "round_trips": pc.equal(decoded, texts),
            }
            yield pa.record_batch(
                fields | {"ids": ids} if with_ids else fields
            ).to_struct_array()

    limit_arrow_batch_size(documents.sparkSession)
    results = documents.select(
        "doc_id", verify_udf(sanitize_utf8("text")).alias("result")
    )
    return results.select("doc_id", "result.*")


def encode_texts(
    model: PieceModel, texts: pa.Array, add_bos_eos: bool = True
) -> pa.ListArray:
    """Encode a batch of texts, tokenizing each distinct word (with its leading spaces) only once."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
    if model.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, text_offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & model.splits_at_spaces
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()

    encoded_chunks = [
        encode_words(model, chunk)
        for chunk in iter_chunks(words.dictionary, _WORD_BYTES_PER_BATCH)
    ]
    ids_by_word = pa.chunked_array(
        encoded_chunks, pa.list_(pa.int32())
    ).combine_chunks()
    ids, word_offsets = flatten_lists(ids_by_word.take(words.indices))
    offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
    if add_bos_eos:
        bos_eos_ids = np.tile([model.begin_id, model.end_id], len(texts))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        offsets = offsets + 2 * np.arange(len(offsets))
    return to_list_array(ids, offsets)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> list[str]:
    """Decode a batch of token id lists into strings."""
    ids, offsets = flatten_lists(id_lists)
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"ids must lie between 0 and {model.size - 1}")
    non_control_positions = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
    first_positions = non_control_positions[
        np.searchsorted(non_control_positions, offsets[:-1])
    ]
    surface_indices = ids.astype(np.int32)
    surface_indices[first_positions[first_positions < offsets[1:]]] += model.size
    data, byte_offsets = flatten_bytes(model.surfaces.take(surface_indices))
    texts = (
        data[start:end].tobytes().strip(CONTROL_SURFACE)
        for start, end in pairwise(byte_offsets[offsets])
    )
    return [_decode_utf8(text) for text in texts]


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_chunks(batch, _BYTES_PER_BATCH)
    # Python workers are reused across tasks and would otherwise retain their largest batch's memory.
    pa.default_memory_pool().release_unused()


def _decode_in_batches(model: PieceModel, ids: pa.Array) -> pa.Array:
    chunks = iter_chunks(ids, _TOKENS_PER_BATCH)
    return pa.array(
        [text for chunk in chunks for text in decode_ids(model, chunk)], pa.string()
    )


def _hash_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    rows = (values[start:end] for start, end in pairwise(offsets))
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _INVALID_BYTE.sub("�", escaped.replace(_CONTROL_MARKER, ""))

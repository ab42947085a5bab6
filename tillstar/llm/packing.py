"""Pack token ids into fixed-length training sequences, stored as binary matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import limit_arrow_batch_size, iter_chunks
from tillstar.llm.packed_shard import PackedShard
from tillstar.llm.storage import (
    distribute_files,
    prepare_output_folder,
    commit_manifest,
    read_manifest,
    generate_file_stem,
)
from tillstar.sources.files import Folder

_MANIFEST_SCHEMA = "shard string, n_sequences long, n_segments long, n_tokens long"
_SEQUENCE_SCHEMA = """
    shard string, sequence int, n_tokens int, input_ids array<int>, position_ids array<int>,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>
"""
_TOKENS_PER_BATCH = 1 << 19
_SHARDS_PER_TASK = 4


def write_packed_sequences(
    encoded_df: DataFrame,
    folder: str,
    vocabulary_size: int,
    length: int = 4096,
    pad_id: int = 0,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack ``doc_id, ids`` rows into sequences of ``length`` tokens and return the shard manifest.

    Documents that fit in one sequence are never split. Longer ones are split into full sequences
    plus a remainder, without truncation. Each task packs about ``shard_tokens`` tokens at a time
    using best-fit decreasing, breaking ties by input order. A thousand documents are enough to
    make padding negligible, so no shuffle is needed. See ``PackedShard`` for the file format.
    Token ids are stored as uint16 if the vocabulary fits, and as uint32 otherwise.

    Null or empty ``ids`` produce no segment. Duplicate rows are all packed, a null ``doc_id`` is
    preserved, and other columns are ignored. Empty input produces an empty manifest. A folder with
    committed output is rejected, and only shards listed in the manifest are part of the output.
    """
    if length < 1 or not 0 <= pad_id < vocabulary_size:
        raise ValueError(
            "sequences need a length, and the padding id must be in the vocabulary"
        )
    dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
    folder = prepare_output_folder(encoded_df.sparkSession, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in _rebatch_by_tokens(batches, shard_tokens):
            shard = PackedShard.pack(documents, length, pad_id, dtype)
            shard_name = generate_file_stem()
            if len(shard.input_ids):
                shard.save(f"{folder}/{shard_name}")
                counts = {
                    "n_sequences": [len(shard.input_ids)],
                    "n_segments": [len(shard.doc_ids)],
                    "n_tokens": [int(shard.filled.sum())],
                }
                yield pa.record_batch({"shard": [shard_name], **counts})

    limit_arrow_batch_size(encoded_df.sparkSession)
    input_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return commit_manifest(input_df.mapInArrow(write_shards, _MANIFEST_SCHEMA), folder)


def read_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored sequence, with padded ``input_ids`` and ``position_ids``.

    Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and comes from document
    ``doc_ids[i]``, starting at token offset ``doc_offsets[i]``.
    """
    folder = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_name in (
            name for batch in batches for name in batch["shard"].to_pylist()
        ):
            shard = PackedShard.load(f"{folder}/{shard_name}")
            n_sequences, length = shard.input_ids.shape
            batch_size = max(1, _TOKENS_PER_BATCH // length)
            for start in range(0, n_sequences, batch_size):
                columns = shard.sequences(start, start + batch_size)
                yield pa.record_batch(
                    {"shard": [shard_name] * len(columns["sequence"]), **columns}
                )

    shards_df = read_manifest(spark, folder).select("shard")
    return distribute_files(shards_df, _SHARDS_PER_TASK).mapInArrow(
        read_shards, _SEQUENCE_SCHEMA
    )


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Rebatch into tables of about ``target_tokens`` tokens, counting one extra token per row."""
    pending, n_tokens = [], 0
    for batch in batches:
        start = 0
        for chunk in iter_chunks(batch["ids"], target_tokens // 8):
            pending.append(batch.slice(start, len(chunk)))
            start = start + len(chunk)
            n_tokens = n_tokens + len(chunk) + len(chunk.flatten())
            if n_tokens >= target_tokens:
                yield pa.Table.from_batches(pending)
                pending, n_tokens = [], 0
    if pending:
        yield pa.Table.from_batches(pending)

"""Parse formatted conversations to verify that turns and loss masks were preserved."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.chat_formats import CHATML, parse_chatml

_DIGESTS_SCHEMA = """
    n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long
"""
_ROWS_PER_BATCH = 4096


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from the ChatML output of ``format_conversations``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans. SHA-256 must be computed
    sequentially, so the parts of a split conversation are streamed through a single task in order.
    Unsplit conversations are hashed map-side, and only their digests are shuffled.
    """
    digest_fields = StructType.fromDDL(_DIGESTS_SCHEMA)
    shuffle_schema = StructType([*formatted_df.schema, *digest_fields])
    output_schema = StructType([formatted_df.schema["conv_id"], *digest_fields])
    arrow_shuffle_schema = to_arrow_schema(shuffle_schema)
    arrow_output_schema = to_arrow_schema(output_schema)

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    _digest_conversation(part["conv_id"], [part])
                    if part["is_whole"]
                    else part
                )
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_shuffle_schema)

    def digest_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(input_rows, lambda row: (row["conv_id"], row["text"] is None))
        rows = (
            next(group) if is_digest else _digest_conversation(conv_id, group)
            for (conv_id, is_digest), group in groups
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_output_schema)

    limit_arrow_batch_size(formatted_df.sparkSession)
    return (
        formatted_df.mapInArrow(digest_unsplit, shuffle_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_split, output_schema)
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in parse_chatml(part["text"]):
            counts["n_turns"] += 1
            turns_hasher.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = CHATML.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hasher.update(loss_text.encode())
    hashes = {
        "turns_sha256": turns_hasher.digest(),
        "loss_sha256": loss_hasher.digest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}

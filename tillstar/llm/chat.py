"""Format conversations for supervised fine-tuning and compute their loss spans."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.chat_formats import CHATML, ChatFormat
from tillstar.llm.columns import (
    make_struct,
    sort_array_by,
    text_sort_key,
    sanitize_utf8,
)
from tillstar.llm.storage import materialize
from tillstar.llm.templating.closures import (
    OutputTooLongError,
    RenderResult,
    compile_template,
    get_required_context,
)
from tillstar.llm.templating.operations import Excerpt
from tillstar.llm.templating.reach import ContextRequirement
from tillstar.operators.ordering import running_totals
from tillstar.operators.partitioning import splittable_join

_RENDERED_SCHEMA = """
    part long, is_whole boolean, text string, loss_spans array<struct<start: long, end: long>>
"""
_BYTES_PER_TURN = 256
_MAX_BATCH_CHARS = 8 << 20


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = CHATML, part_bytes: int = 4 << 20
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, is_whole, text, loss_spans``.

    ``loss_spans`` holds the ``start, end`` code point offsets of the template's generation blocks.
    A conversation is rendered as a single part, numbered 0, unless it exceeds ``part_bytes`` or its
    output is too long to buffer. It is then split at turn boundaries, and each part is numbered by
    the offset of its first turn. Concatenating the parts gives the full text.

    Each part also receives the context messages that the template can access from it. The template
    may therefore loop once over the messages or a slice of them, and access messages at fixed
    offsets from the current message or from either end. Any other template is rejected, regardless
    of conversation length.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and ``text_sort_key``. Null
    roles and texts are treated as empty, duplicate rows are all rendered, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    A malformed or unsupported template raises ``TemplateError`` immediately. A template that raises
    an error itself, or does excessive work on a message relative to the input it can access from
    there, fails the job regardless of ``part_bytes``.
    """
    required_context = get_required_context(chat_format.template, chat_format.constants)
    render = compile_template(chat_format.template, chat_format.constants)

    def escape_turn(turn: dict) -> dict:
        role = chat_format.escape_role(turn["role"])
        content = chat_format.escape(turn["content"])
        return {"role": role, "content": content}

    def build_excerpt(part: dict) -> Excerpt:
        messages = [escape_turn(turn) for turn in part["messages"]]
        context = {
            entry["place"]: escape_turn(entry["message"])
            for entry in part.get("context") or ()
        }
        return Excerpt(messages, part.get("offset") or 0, part["total"], context)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for part in (part for batch in batches for part in batch.to_pylist()):
            for excerpt, (text, spans) in _render_in_chunks(
                render, build_excerpt(part)
            ):
                is_whole = len(excerpt.messages) == excerpt.total
                rows.append((part["conv_id"], excerpt.offset, is_whole, text, spans))
                buffered_size += len(text) + _BYTES_PER_TURN * len(excerpt.messages)
                if buffered_size >= _MAX_BATCH_CHARS:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_size = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    limit_arrow_batch_size(turns_df.sparkSession)
    parts_df = _split_into_parts(turns_df, part_bytes, required_context).withColumn(
        "conv_id", F.col("key.conv_id")
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))
    return parts_df.drop("key", "part").mapInArrow(render_parts, schema)


def _render_in_chunks(
    render: Callable[..., RenderResult], excerpt: Excerpt
) -> Iterator[tuple[Excerpt, RenderResult]]:
    """Render an excerpt, halving it until each chunk fits the output limit or has one message."""
    stack = [excerpt]
    while stack:
        chunk = stack.pop()
        try:
            yield chunk, render(
                chunk, _MAX_BATCH_CHARS if chunk.messages[1:] else math.inf
            )
        except OutputTooLongError:
            stack += reversed(chunk.halves())


def _split_into_parts(
    turns_df: DataFrame, part_bytes: int, required_context: ContextRequirement
) -> DataFrame:
    """Split conversations into parts, each with an ordered ``messages`` array.

    Sizes are computed first to avoid collecting an oversized conversation into a single row.
    """
    role = sanitize_utf8("role")
    content = sanitize_utf8("text")
    message = make_struct(
        unnumbered=F.isnull("turn"), turn=F.col("turn"), role=role, content=content
    )
    size_bytes = (
        F.octet_length(role).cast("long") + F.octet_length(content) + _BYTES_PER_TURN
    )
    # Wrap the ID in a struct to make the join key null-safe.
    join_key = F.struct("conv_id")
    messages_df = turns_df.select(
        join_key.alias("key"), message.alias("message"), size_bytes.alias("weight")
    )
    sizes_df = messages_df.groupBy("key").agg(F.sum("weight").alias("weight"))
    oversized_keys_df = materialize(
        sizes_df.where(F.col("weight") > part_bytes).select("key")
    )

    messages = sort_array_by(F.collect_list("message"), _message_sort_key).alias(
        "messages"
    )
    unsplit_df = (
        splittable_join(messages_df, oversized_keys_df, ["key"], "left_anti")
        .groupBy("key")
        .agg(messages)
    )
    unsplit_df = unsplit_df.withColumns(
        {"part": F.lit(0).cast("long"), "total": F.size("messages")}
    )
    if oversized_keys_df.isEmpty():
        return unsplit_df

    # Materialize row IDs so that ties between duplicate rows break the same way on task retries.
    oversized_df = messages_df.join(oversized_keys_df, "key", "left_semi")
    oversized_df = materialize(
        oversized_df.withColumn("copy", F.monotonically_increasing_id())
    )
    measures = {"turns": F.lit(1), "bytes": F.col("weight")}
    order_by = [_message_sort_key(F.col("message")), "copy"]
    indexed_df = materialize(
        running_totals(oversized_df, order_by, measures, ["key"]).select(
            "key",
            "message",
            F.floor(F.col("bytes_before") / part_bytes).alias("part"),
            F.col("turns_before").alias("place"),
            F.col("turns_overall").alias("total"),
        )
    )
    bounds_aggs = F.min("place").alias("offset"), F.min("total").alias("total")
    split_df = indexed_df.groupBy("key", "part").agg(messages, *bounds_aggs)
    if required_context.ends or required_context.neighbours:
        bounds_df = indexed_df.groupBy("key", "part").agg(
            *bounds_aggs, (F.max("place") + 1).alias("end")
        )
        split_df = split_df.join(
            _get_context_messages(bounds_df, indexed_df, required_context),
            ["key", "part"],
            "left",
        )
    return unsplit_df.unionByName(split_df, allowMissingColumns=True)


def _message_sort_key(message: Column) -> Column:
    return message.withField("content", text_sort_key(message.content))


def _get_context_messages(
    bounds_df: DataFrame, indexed_df: DataFrame, required_context: ContextRequirement
) -> DataFrame:
    """Collect the context messages each part needs, as ``place`` (position), ``message`` structs."""

    def position_range(start: Column, count: int) -> Column:
        return F.slice(F.sequence(start, start + count), 1, count)

    context_positions = F.array_union(
        F.concat(
            position_range(F.lit(0), required_context.ends),
            position_range(
                F.col("total") - required_context.ends, required_context.ends
            ),
        ),
        F.concat(
            position_range(
                F.col("offset") - required_context.neighbours,
                required_context.neighbours,
            ),
            position_range(F.col("end"), required_context.neighbours),
        ),
    )
    return (
        bounds_df.select("key", "part", F.explode(context_positions).alias("place"))
        .join(indexed_df.select("key", "place", "message"), ["key", "place"])
        .groupBy("key", "part")
        .agg(F.collect_list(F.struct("place", "message")).alias("context"))
    )

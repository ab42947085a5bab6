"""Repair conversation structure with minimum-cost edits, recording each edit."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal
from tillstar.llm import turn_viterbi as viterbi
from tillstar.llm.batches import (
    to_list_array,
    flatten_lists,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from tillstar.llm.columns import (
    make_struct,
    sort_array_by,
    text_sort_key,
    sanitize_utf8,
)
from tillstar.llm.rank_convergence import compute_start_vectors, unit_vector
from tillstar.llm.storage import materialize
from tillstar.llm.turn_viterbi import EditCosts, Lattice
from tillstar.operators.ordering import running_totals
from tillstar.operators.partitioning import join_totals, splittable_join

FAULTS = ("blank", "duplicate", "truncated")

_N_STATES = len(viterbi.STATES)
_TERMINAL_COSTS = [0] * _N_STATES
_INITIAL_COSTS = unit_vector(viterbi.START, _N_STATES)
_WHITESPACE = " \t\n\x0b\x0c\r"
_PART_KEYS = ["chain", "part"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk limits: at most ``turns`` turns and about ``text_bytes``. Neither affects the repairs."""

    turns: int = 256
    text_bytes: int = 4 << 20
    fix_up_passes: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.turns <= self.text_bytes or self.fix_up_passes < 0:
            raise ValueError(
                "a chunk needs room for a turn, and a byte for each of its turns"
            )

    @property
    def weight(self) -> Column:
        """A turn's weight in bytes, capped at the chunk size so that chunk numbers have no gaps."""
        size = F.greatest(
            F.octet_length("text"), F.lit(-(-self.text_bytes // self.turns))
        )
        return F.least(size, F.lit(self.text_bytes))


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has columns ``conv_id, turn, role, text``. A turn's ``fault`` is the first matching
    rule: ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does
    not end in one of ``.!?``). Each turn is deleted (D), kept (K) or relabeled as user or assistant
    (R), and empty turns may be inserted (I). Blank and duplicate turns are always deleted. Ties
    between plans are broken lexicographically by edit code.

    Returns ``conv_id, part, n_parts, edits``. Long conversations are split into parts that are
    solved by separate tasks. Each edit holds its code, ``cost`` and resulting ``role`` and
    ``text``. Edits other than insertions also hold the source row's ``turn`` and ``fault``, the
    ``gap`` in turn numbers before it, and an ``illegal`` flag for an invalid role transition.

    Turns are ordered by turn number (nulls first), then role and ``text_sort_key``. Null roles and
    texts are treated as empty strings, repeated rows are duplicates, and null is a valid
    ``conv_id``. Long texts are compared and preserved in full. Other columns are ignored, and empty
    input returns no rows.
    """
    limit_arrow_batch_size(turns.sparkSession)
    normalized_df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("chain"),
        F.col("turn").cast("long").alias("turn"),
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    weights = normalized_df.groupBy("chain.conv_id").agg(
        F.sum(chunking.weight).alias("weight")
    )
    oversized_df = weights.filter(F.col("weight") > chunking.text_bytes)
    long_conv_ids = materialize(oversized_df.select(F.struct("conv_id").alias("chain")))
    if long_conv_ids.isEmpty():
        return _trace_edits(_chunk_short_conversations(normalized_df), costs)
    short_chunks = _chunk_short_conversations(
        splittable_join(normalized_df, long_conv_ids, ["chain"], "left_anti")
    )
    long_chunks = _chunk_long_conversations(
        normalized_df.join(long_conv_ids, "chain", "left_semi"), chunking
    )
    resolved_chunks = _resolve_chunk_boundaries(
        long_chunks, costs, chunking.fix_up_passes
    )
    return _trace_edits(short_chunks, costs).unionByName(
        _trace_edits(resolved_chunks, costs)
    )


def apply_repairs(plans: DataFrame) -> DataFrame:
    """Apply repair plans. Returns ``conv_id, turn, role, text``, numbered consecutively from 0."""
    retained_edits = F.filter("edits", lambda edit: edit.edit != "D").alias("kept")
    conv_key = F.struct("conv_id").alias("chain")
    parts = materialize(
        plans.select(conv_key, "part", "n_parts", retained_edits), bulky=True
    )
    sizes = parts.filter(F.col("n_parts") > 1).select(
        *_PART_KEYS, F.size("kept").alias("size")
    )
    offsets = running_totals(sizes, ["part"], {"turns": F.col("size")}, ["chain"])
    edits = parts.join(offsets, _PART_KEYS, "left").select(
        "*", F.posexplode("kept").alias("at", "edit")
    )
    turn_number = F.coalesce("turns_before", F.lit(0)) + F.col("at")
    return edits.select(
        "chain.conv_id", turn_number.alias("turn"), "edit.role", "edit.text"
    )


def _chunk_short_conversations(turns: DataFrame) -> DataFrame:
    """Build one chunk per conversation. Both boundaries are known, so no speculation is needed."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy("chain", "role", "text").orderBy("turn"))
        > 1
    )
    flagged_turns = turns.repartition("chain").withColumn("is_repeat", is_duplicate)
    return (
        flagged_turns.groupBy("chain")
        .agg(_collect_sorted_turns())
        .withColumns(
            {
                "part": F.lit(0).cast("long"),
                "n_parts": F.lit(1).cast("long"),
                "before": F.lit(None).cast("struct<turn: long, role: string>"),
                "end_costs": array_literal(_TERMINAL_COSTS, "long"),
                "entry": array_literal(_INITIAL_COSTS, "long"),
            }
        )
    )


def _chunk_long_conversations(turns: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Chunk long conversations. The distributed sort and duplicate check omit the full text."""
    turns_with_id = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id())
    )
    turn_metadata = turns_with_id.select(
        "chain",
        "copy",
        _turn_sort_key(F.struct("turn", "role", "text")).alias("order"),
        F.struct("role", F.unhex(F.sha2("text", 256)).alias("digest")).alias("content"),
        chunking.weight.alias("weight"),
    )
    offsets = running_totals(
        turn_metadata, ["order", "copy"], {"weight": F.col("weight")}, ["chain"]
    )
    offsets = materialize(
        offsets.select("chain", "copy", "content", F.col("weight_before").alias("at"))
    )
    first_offsets = offsets.groupBy("chain", "content").agg(
        F.min("at").alias("first_at")
    )
    assignments = join_totals(offsets, first_offsets, ["chain", "content"]).select(
        "copy",
        F.call_function("div", F.col("at"), F.lit(chunking.text_bytes)).alias("part"),
        (F.col("at") > F.col("first_at")).alias("is_repeat"),
    )
    chunks = (
        turns_with_id.join(assignments, "copy")
        .groupBy(*_PART_KEYS)
        .agg(_collect_sorted_turns())
    )
    return materialize(chunks, bulky=True)


def _turn_sort_key(row: Column) -> Column:
    return make_struct(turn=row.turn, role=row.role, text=text_sort_key(row.text))


def _collect_sorted_turns() -> Column:
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = F.struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
    return sort_array_by(F.collect_list(turn), _turn_sort_key).alias("turns")


def _resolve_chunk_boundaries(
    chunks: DataFrame, costs: EditCosts, fix_up_passes: int
) -> DataFrame:
    """Compute each chunk's end costs (backward pass), then its entry state (forward pass).

    The passes process only one byte per turn and do not shuffle the text.
    """

    @F.arrow_udf("array<long>")
    def start_costs_udf(symbols: pa.Array, end_costs: pa.Array) -> pa.Array:
        return _to_vectors(_build_lattice(symbols, end_costs, costs).start_costs)

    @F.arrow_udf("array<long>")
    def exit_state_udf(
        symbols: pa.Array, end_costs: pa.Array, entry_vectors: pa.Array
    ) -> pa.Array:
        exit_states = (
            _build_lattice(symbols, end_costs, costs)
            .trace(_to_matrix(entry_vectors).argmin(axis=1))
            .exits
        )
        return _to_vectors(
            np.where(exit_states[:, None] == viterbi.STATES, 0, viterbi.INFINITE_COST)
        )

    part_counts = chunks.groupBy("chain").agg(F.count("*").alias("n_parts"))
    symbols_df = join_totals(
        chunks.select(*_PART_KEYS, _symbols().alias("symbols")), part_counts, ["chain"]
    )
    symbols_df = materialize(
        symbols_df.withColumn("symbols", _append_end_symbol(F.col("symbols")))
    )
    backward_df = compute_start_vectors(
        symbols_df.withColumn("place", F.col("n_parts") - 1 - F.col("part")),
        lambda end_costs: start_costs_udf("symbols", end_costs),
        _TERMINAL_COSTS,
        fix_up_passes,
    )
    forward_df = compute_start_vectors(
        backward_df.withColumnRenamed("start", "end_costs").withColumn(
            "place", F.col("part")
        ),
        lambda entry_vector: exit_state_udf("symbols", "end_costs", entry_vector),
        _INITIAL_COSTS,
        fix_up_passes,
    )
    boundaries = forward_df.select(
        *_PART_KEYS, "n_parts", "end_costs", F.col("start").alias("entry")
    )
    last_turn = make_struct(
        turn=F.element_at("turns.turn", -1), role=F.element_at("turns.role", -1)
    )
    prev_turns = chunks.select(
        "chain", (F.col("part") + 1).alias("part"), last_turn.alias("before")
    )
    return chunks.join(boundaries.join(prev_turns, _PART_KEYS, "left"), _PART_KEYS)


def _trace_edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf("array<struct<edit: long, cost: long, at: long, state: long>>")
    def trace_udf(
        symbols: pa.Array, end_costs: pa.Array, entry_vectors: pa.Array
    ) -> pa.Array:
        trace = _build_lattice(symbols, end_costs, costs).trace(
            _to_matrix(entry_vectors).argmin(axis=1)
        )
        fields = [trace.edits, trace.costs, trace.turns, trace.states]
        steps = pa.StructArray.from_arrays(fields, ["edit", "cost", "at", "state"])
        return to_list_array(steps, lengths_to_offsets(trace.counts))

    def build_edit(step: Column) -> Column:
        def when_not_insert(value: Column) -> Column:
            return F.when(edit_code != "I", value)

        edit_code = F.lit(viterbi.EDIT_CODES).substr(step.edit + 1, F.lit(1))
        index = step.at.cast("int")
        row = F.get("turns", index)
        prev_row = F.get("turns", index - 1)
        prev_turn = F.coalesce(
            F.when(index > 0, make_struct(turn=prev_row.turn, role=prev_row.role)),
            "before",
        )
        initials = F.concat(
            F.left(prev_turn.role, F.lit(1)), F.left(row.role, F.lit(1))
        )
        expected_role = F.when(step.state == viterbi.AFTER_USER, "user").otherwise(
            "assistant"
        )
        return make_struct(
            edit=edit_code,
            cost=step.cost,
            role=F.when(edit_code.isin("I", "R"), expected_role).otherwise(row.role),
            text=when_not_insert(row.text).otherwise(""),
            turn=when_not_insert(row.turn),
            fault=when_not_insert(row.fault),
            gap=when_not_insert(
                F.greatest(F.try_subtract(row.turn, prev_turn.turn) - 1, F.lit(0))
            ),
            illegal=when_not_insert(
                F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False))
            ),
        )

    traced_df = chunks.withColumn(
        "steps", trace_udf(_append_end_symbol(_symbols()), "end_costs", "entry")
    )
    edits = F.transform("steps", build_edit).alias("edits")
    return traced_df.select("chain.conv_id", "part", "n_parts", edits)


def _symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        role_position = F.instr(
            F.lit(viterbi.ROLE_INITIALS), F.left(turn.role, F.lit(1))
        )
        flag = F.when(turn.fault == "truncated", viterbi.TRUNCATED).otherwise(
            viterbi.UNUSABLE
        )
        flag = F.when(turn.fault.isNull(), 0).otherwise(flag)
        return (F.greatest(role_position - 1, F.lit(0)) + flag).cast("byte")

    return F.transform("turns", encode_turn)


def _append_end_symbol(symbols: Column) -> Column:
    is_last = F.col("part") == F.col("n_parts") - 1
    return F.concat(
        symbols,
        F.array_repeat(F.lit(viterbi.END_SYMBOL).cast("byte"), is_last.cast("int")),
    )


def _build_lattice(symbols: pa.Array, end_costs: pa.Array, costs: EditCosts) -> Lattice:
    return Lattice(*flatten_lists(symbols), _to_matrix(end_costs), costs)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return flatten_lists(vectors)[0].reshape(-1, _N_STATES)


def _to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * _N_STATES)

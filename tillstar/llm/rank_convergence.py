"""Parallel evaluation of a min-plus recurrence using rank convergence (Maleki et al., 2014).

Each chunk depends on the final cost vector of the previous chunk. To run in parallel, chunks start
from an initial guess instead. Most quickly converge to the correct vector up to an additive
constant, which does not affect any decision. Fix-up passes recompute the chunks whose start vector
differs from the previous chunk's end vector by more than a constant, until none remain.

Some chunks never converge, and a correction would propagate through a run of them at only one chunk
per pass. Chains that have not converged after a few passes therefore fall back to a prefix scan by
recursive doubling, which is also exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal
from tillstar.llm.storage import materialize
from tillstar.llm.turn_viterbi import INFINITE_COST

_CHUNK_KEYS = ["chain", "place"]


def unit_vector(state: int, n_states: int) -> list[int]:
    """Return the min-plus unit vector: zero cost for ``state`` and infinite cost elsewhere."""
    return [0 if i == state else INFINITE_COST for i in range(n_states)]


def compute_start_vectors(
    chunks: DataFrame,
    run: Callable[[Column], Column],
    first: Sequence[int],
    fix_up_passes: int,
) -> DataFrame:
    """Add each chunk's exact start vector, normalized to a minimum of zero, as ``start``.

    ``place`` is a chunk's zero-based index in its ``chain``, and chunk 0 starts from ``first``.
    ``run`` computes a chunk's end vector from its start vector and its own columns.
    """

    def evaluate_chunks(df: DataFrame, start: Column) -> DataFrame:
        evaluated = df.withColumn("start", start).withColumn(
            "outcome", run(F.col("start"))
        )
        return evaluated.select(
            *chunks.columns,
            "start",
            _normalise_costs(F.col("outcome")).alias("outcome"),
        )

    initial_costs, guess = (
        array_literal(vector, "long") for vector in (first, [0] * len(first))
    )
    state = materialize(
        evaluate_chunks(
            chunks, F.when(F.col("place") == 0, initial_costs).otherwise(guess)
        )
    )
    is_stale = F.coalesce(F.col("handed") != F.col("start"), F.lit(False))
    for passes_left in reversed(range(fix_up_passes + 1)):
        with_previous = _join_preceding_chunk(
            state, 1, F.col("outcome").alias("handed")
        )
        stale = materialize(with_previous.filter(is_stale))
        if stale.isEmpty():
            return state.drop("outcome")
        if passes_left:
            recomputed = evaluate_chunks(stale, F.col("handed"))
            state = materialize(
                with_previous.filter(~is_stale).drop("handed").unionByName(recomputed)
            )
    unconverged = stale.select("chain").distinct()
    fallback_starts = _doubled_starts(
        chunks.join(unconverged, "chain", "left_semi"), run, initial_costs, len(first)
    )
    return (
        state.join(unconverged, "chain", "left_anti")
        .drop("outcome")
        .unionByName(fallback_starts)
    )


def _doubled_starts(
    chunks: DataFrame,
    run: Callable[[Column], Column],
    initial_costs: Column,
    n_states: int,
) -> DataFrame:
    """Compute start vectors with a recursive-doubling prefix scan.

    Running a chunk on each unit vector gives its transition matrix, and these matrices compose by
    min-plus multiplication.
    """

    def apply_matrix(vector: Column) -> Column:
        def compute_min_cost(state: int) -> Column:
            path_costs = (
                F.col("matrix")[prev][state] + vector[prev] for prev in range(n_states)
            )
            return F.least(*path_costs, F.lit(INFINITE_COST))

        return F.array(*map(compute_min_cost, range(n_states)))

    unit_vectors = (
        array_literal(unit_vector(state, n_states), "long") for state in range(n_states)
    )
    matrices = materialize(
        chunks.select(*_CHUNK_KEYS, F.array(*map(run, unit_vectors)).alias("matrix"))
    )
    for power in range(matrices.agg(F.max("place")).first()[0].bit_length()):
        paired = _join_preceding_chunk(
            matrices, 1 << power, F.col("matrix").alias("earlier")
        )
        product = F.coalesce(F.transform("earlier", apply_matrix), "matrix")
        matrices = materialize(paired.select(*_CHUNK_KEYS, product.alias("matrix")))
    with_start = _join_preceding_chunk(
        chunks, 1, apply_matrix(initial_costs).alias("start"), matrices
    )
    return with_start.withColumn(
        "start", _normalise_costs(F.coalesce("start", initial_costs))
    )


def _join_preceding_chunk(
    chunks: DataFrame, offset: int, value: Column, source: DataFrame | None = None
) -> DataFrame:
    shifted_index = (F.col("place") + offset).alias("place")
    preceding = (chunks if source is None else source).select(
        "chain", shifted_index, value
    )
    return chunks.join(preceding, _CHUNK_KEYS, "left")


def _normalise_costs(vector: Column) -> Column:
    return F.transform(vector, lambda cost: cost - F.array_min(vector))

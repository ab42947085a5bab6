"""Helpers for building expensive column expressions that are evaluated only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import let

MAX_ID = 2**63 - 1
_SCAN_BLOCK_SIZE = 128


def make_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply ``null_to_empty`` and replace malformed UTF-8 with U+FFFD.

    Spark allows malformed UTF-8 in strings, but Python fails to decode it.
    """
    return F.make_valid_utf8(null_to_empty(column))


def id_sort_key(column: str) -> Column:
    """Return a nulls-last sort key for an integer ID column."""
    return F.coalesce(F.col(column).cast("long"), F.lit(MAX_ID))


def text_sort_key(text: Column) -> Column:
    """Return a sort key made of the first 256 characters and a hash of the full text.

    The key size is bounded because Spark collects a sample of keys on the driver for a global sort.
    """
    return make_struct(opening=F.left(text, F.lit(256)), hash=F.xxhash64(text))


def sort_array_by(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array by ``key``, breaking ties by element value."""
    return F.sort_array(
        F.transform(values, lambda x: make_struct(key=key(x), value=x))
    ).value


def scan_array(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, returning the accumulator state after each element.

    Appending to an array copies it, so states are accumulated in blocks of bounded size.
    """

    def scan_block(block: Column, prev_state: Column) -> Column:
        def append_state(states: Column, value: Column) -> Column:
            return F.concat(states, F.array(merge(F.element_at(states, -1), value)))

        return F.slice(
            F.aggregate(block, F.array(prev_state), append_state), 2, _SCAN_BLOCK_SIZE
        )

    def scan_in_blocks(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            prev_state = F.element_at(F.element_at(blocks, -1), -1)
            block = F.slice(values, start + 1, _SCAN_BLOCK_SIZE)
            return F.concat(blocks, F.array(scan_block(block, prev_state)))

        starts = F.sequence(F.lit(0), F.array_size(values), F.lit(_SCAN_BLOCK_SIZE))
        states = F.flatten(F.aggregate(starts, F.array(F.array(initial)), append_block))
        return F.slice(states, 2, F.array_size(values))

    return let(values, scan_in_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def attach(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing input columns with the same names.

    The struct is passed through ``explode`` so that predicate pushdown of a later filter on one
    field does not duplicate the whole expression below the projection.
    """
    temp_name = unique_column_name(df, "result")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    return (
        exploded_df.drop(*exploded_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def with_text(documents_df: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and, if the ``n_chars`` column exists, recompute it for changed rows."""
    updates = {"text": text}
    if "n_chars" in documents_df.columns:
        length = F.length(text).cast(documents_df.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(text != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return documents_df.withColumns(updates)

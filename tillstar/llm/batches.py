"""Utilities for processing variable-length Arrow data as flat NumPy arrays in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand spans with the given starts and lengths into a flat array of indices."""
    return np.repeat(starts, lengths) + positions_within_segments(lengths)


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return positions_within_segments(
        np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def radix_argsort(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the stable argsort of integers in ``[0, limit)`` in linear time.

    ``limit`` must be at most 2 ** 32. NumPy only uses radix sort for keys of up to 16 bits, so
    wider keys are sorted in two passes.
    """
    order = values.astype(np.uint8 if limit <= 1 << 8 else np.uint16).argsort(
        kind="stable"
    )
    if limit > 1 << 16:
        return order.take(
            radix_argsort(values.take(order) >> 16, (limit - 1 >> 16) + 1)
        )
    return order


def iter_chunks(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_size`` bytes or list elements.

    A value larger than ``max_size`` is yielded as its own chunk.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:stop]
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = pc.list_flatten(lists)
    if values.null_count:
        raise ValueError("a list of numbers holds a null")
    return values.to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)

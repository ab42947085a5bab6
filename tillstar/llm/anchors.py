"""Minimizers (Schleimer, Wilkerson and Aiken, 2003), used to co-locate identical windows.

A window's *anchor* (minimizer) is its fixed-length substring with the lowest hash. It depends only
on the window's bytes, so identical windows have identical anchors. Adjacent windows usually share
an anchor, and a run of such windows forms a *passage*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillstar.llm.batches import sliding_uint64_words, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a sort key hold the position. Chunks this small also fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
MAX_WINDOW_LENGTH = 1 << 15


def choose_anchor_length(window_size: int) -> int:
    """Return the anchor length for a window size.

    Long anchors rarely match by chance, whereas short ones produce fewer, longer passages.
    """
    return max(8, window_size * 9 // 16) if window_size >= 8 else window_size


def split_into_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of concatenated texts into passages, with each window in exactly one.

    Returns each passage's anchor hash, text index, start offset within the text and window count.
    """
    empty = np.zeros(0, np.int64)
    chunks = [
        (empty.view(np.uint64), empty),
        *_iter_anchor_changes(data, offsets, window_size),
    ]
    anchors, starts = (np.concatenate(column) for column in zip(*chunks))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window_size + 1
    )
    valid_indices = np.flatnonzero(ends > starts)
    columns = anchors, text_indices, starts - offsets[text_indices], ends - starts
    return tuple(column[valid_indices] for column in columns)


def _iter_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield anchor hashes and positions of windows where a text starts or the anchor changes."""
    anchor_length = choose_anchor_length(window_size)
    positions = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint64)
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            anchor_length,
        )
        keys = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        min_keys = _sliding_minimum(keys, window_size - anchor_length + 1)
        is_start = run_start_mask(min_keys)
        text_slice = slice(
            *np.searchsorted(offsets, [chunk_start, chunk_start + len(min_keys)])
        )
        is_start[offsets[text_slice] - chunk_start] = True
        starts = np.flatnonzero(is_start)
        yield hashes[
            (min_keys[starts] & _POSITION_MASK).view(np.int64)
        ], starts + chunk_start


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position."""
    words = sliding_uint64_words(data) << np.uint64(8 * max(0, 8 - length))
    words ^= words >> np.uint64(29)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values

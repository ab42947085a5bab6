"""Executor-side functions for ``repeats``: emit anchors, match them, and search shards."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillstar.llm.anchors import split_into_passages
from tillstar.llm.batches import (
    to_list_array,
    radix_argsort,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunks,
    positions_within_segments,
    run_start_mask,
)
from tillstar.llm.suffix_array import compute_permuted_lcp, build_suffix_array

_BYTES_PER_BATCH = 9 << 20
# Shuffle record for a passage routed to its anchor's bucket. The bucket implies the other hash
# bits, and ``route`` holds the digits of the destination bucket id for the remaining hops.
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["anchor", "route", "text_id", "start", "windows", "shared"],
        "formats": ["<u4", "<u4", "<i8", "<i4", "<u2", "?"],
    }
)
_NO_WINDOW = -1


class Routing(NamedTuple):
    """Multi-hop shuffle routing in which each task writes to at most ``fan_out`` buckets.

    Each hop shifts one destination digit into an entry's current bucket id and shifts one source
    digit out, as in a de Bruijn network. This keeps the buckets evenly loaded.
    """

    fan_out: int
    hops: int

    @classmethod
    def reaching(cls, num_buckets: int, max_fan_out: int) -> Routing:
        """Return the routing that covers ``num_buckets``, minimizing hops and then fan-out."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= num_buckets)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= num_buckets), hops
        )

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops


def emit_anchor_entries(
    batches: Iterator[pa.RecordBatch], window: int, routing: Routing
):
    """Split ``text_id, body`` rows into passages and yield first-hop ``bucket, entries`` rows."""
    for batch in batches:
        for bodies in iter_chunks(batch["body"], _BYTES_PER_BATCH):
            anchors, text_idx, starts, windows = split_into_passages(
                *flatten_bytes(bodies), window
            )
            text_ids = batch["text_id"].to_numpy()[
                bodies.offset - batch["body"].offset + text_idx
            ]
            routes = (anchors >> 32).astype(np.uint32) % routing.buckets
            entries = np.zeros(len(anchors), _ENTRY_DTYPE)
            for name, values in zip(
                _ENTRY_DTYPE.names, (anchors, routes, text_ids, starts, windows)
            ):
                entries[name] = values
            source_bucket = int(anchors.sum()) % routing.buckets
            yield _route_to_next_hop(
                entries, anchors, source_bucket, routing, routing.hops
            )


def forward_entries(bucket: pa.Table, routing: Routing, hops_left: int) -> pa.Table:
    """Repack one bucket's ``bucket, entries`` rows for the next hop."""
    entries = _unpack_bucket(bucket)
    anchors = entries["anchor"].astype(np.uint64) << 32 | entries["route"]
    return pa.table(
        _route_to_next_hop(
            entries, anchors, bucket["bucket"][0].as_py(), routing, hops_left
        )
    )


def shared_passages(bucket: pa.Table) -> pa.Table:
    """Return ``text_id, range`` for the bucket's passages whose anchor occurs more than once.

    A range is encoded as its first window's offset times 2 ** 16, plus its window count.
    """
    entries = _unpack_bucket(bucket)
    entries = entries[
        entries["shared"] | _compute_duplicate_masks(entries["anchor"])[0]
    ]
    ranges = entries["start"].astype(np.int64) << 16 | entries["windows"]
    return pa.table({"text_id": entries["text_id"].copy(), "range": ranges})


def compute_anchor_hashes(passages: pa.Array, window: int) -> pa.Array:
    """Return the anchor hash of each passage."""
    anchors, _, starts, _ = split_into_passages(*flatten_bytes(passages), window)
    return pa.array(anchors[starts == 0].view(np.int64))


def search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Map a shard of ``digest, skip, passage, rank`` to ``digest, runs`` using a suffix array.

    Each run ``start, end, earliest`` covers consecutive windows of a passage with the same
    ``earliest`` value: the minimum rank of any passage that contains the window.
    """
    data, offsets = flatten_bytes(shard["passage"].combine_chunks())
    window_counts = np.diff(offsets) - window + 1
    positions = positions_within_segments(window_counts)
    window_ids = np.full(len(data), _NO_WINDOW, np.int32)
    window_ids[np.repeat(offsets[:-1], window_counts) + positions] = np.arange(
        len(positions), dtype=np.int32
    )

    # Suffixes that start with the same window are adjacent in the suffix array.
    suffixes = build_suffix_array(data)
    is_new_prefix = (compute_permuted_lcp(data, suffixes) < window).take(suffixes)
    suffix_idx = np.flatnonzero((window_ids != _NO_WINDOW).take(suffixes))
    sorted_ids = window_ids.take(suffixes.take(suffix_idx))
    group_starts = np.flatnonzero(
        run_start_mask(np.cumsum(is_new_prefix, dtype=np.int32).take(suffix_idx))
    )
    earliest = np.repeat(shard["rank"].to_numpy(), window_counts)
    min_ranks = np.minimum.reduceat(earliest.take(sorted_ids), group_starts)
    earliest[sorted_ids] = np.repeat(
        min_ranks, np.diff(group_starts, append=len(sorted_ids))
    )

    run_idx = np.flatnonzero(run_start_mask(earliest) | (positions == 0))
    run_start = (positions + np.repeat(shard["skip"].to_numpy(), window_counts))[
        run_idx
    ]
    run_end = run_start + np.diff(run_idx, append=len(positions)) + window - 1
    runs = pa.StructArray.from_arrays(
        [run_start.astype(np.int32), run_end.astype(np.int32), earliest[run_idx]],
        ["start", "end", "earliest"],
    )
    run_offsets = np.searchsorted(run_idx, lengths_to_offsets(window_counts))
    return pa.table(
        {"digest": shard["digest"], "runs": to_list_array(runs, run_offsets)}
    )


def _route_to_next_hop(
    entries: np.ndarray,
    anchors: np.ndarray,
    bucket: int,
    routing: Routing,
    hops_left: int,
) -> pa.RecordBatch:
    """Group and pack entries by the next digit of their route.

    An anchor duplicated within these entries is already known to be shared. To avoid skew from hot
    anchors, only one of its passages continues to its bucket; the rest are redistributed by text.
    """
    is_duplicated, is_redundant = _compute_duplicate_masks(anchors)
    entries["shared"] |= is_duplicated
    text_ids = entries["text_id"][is_redundant]
    starts = entries["start"][is_redundant]
    salt = text_ids + (text_ids >> 33) * 7919 + (starts >> 16)
    entries["route"][is_redundant] = salt % routing.fan_out**hops_left
    entries["route"], digits = np.divmod(entries["route"], routing.fan_out)
    order = radix_argsort(digits, routing.fan_out)
    entries, digits = entries.take(order), digits.take(order)
    group_starts = np.flatnonzero(run_start_mask(digits))
    packed = [
        _pack_entries(entries[a:b]) for a, b in pairwise([*group_starts, len(entries)])
    ]
    targets = (
        bucket * routing.fan_out + digits[group_starts].astype(np.int64)
    ) % routing.buckets
    return pa.record_batch(
        {"bucket": targets, "entries": pa.array(packed, pa.binary())}
    )


def _unpack_bucket(bucket: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_unpack_entries(packed.as_py()) for packed in bucket["entries"]]
    )


def _compute_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one of each."""
    order = np.argsort(values)
    duplicate_idx = np.flatnonzero(~run_start_mask(values[order]))
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[duplicate_idx]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[duplicate_idx - 1]] = True
    return is_duplicated, is_redundant


def _pack_entries(entries: np.ndarray) -> bytes:
    """Transpose entries into byte planes and compress, since ids and offsets vary little."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack_entries(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return planes.T.copy().view(_ENTRY_DTYPE).ravel()

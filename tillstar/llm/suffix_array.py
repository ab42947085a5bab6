"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and LCP computation.

A suffix is *S-type* if it sorts before the suffix that follows it, and *L-type* otherwise. Once
the leftmost S-type (LMS) suffixes are sorted, two scans induce the order of the rest. The text
ends in a virtual sentinel that is smaller than every other symbol.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.batches import (
    radix_argsort,
    lengths_to_offsets,
    sliding_uint64_words,
    run_start_mask,
)

_PENDING = -1
_MIN_LOOKAHEAD = 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of an array of non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    symbols = symbols.astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms_positions) > 1:
        lms_positions = lms_positions.take(
            _break_ties(*_sort_lms_substrings(symbols, is_s_type, lms_positions))
        )
    return _induced_sort(symbols, is_s_type, lms_positions)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted predecessor, in text order.

    If the same byte precedes both suffixes, the LCP is reducible: it is the previous position's minus one.
    Only irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[suffix_array] = np.append(size, suffix_array[:-1])
    is_reducible = (
        (np.roll(data, 1) == data[prev_suffix - 1])
        & (prev_suffix > 0)
        & (prev_suffix < size)
    )
    is_reducible[:1] = False

    words = sliding_uint64_words(data)
    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(~is_reducible)
    left_pos, right_pos = starts, prev_suffix[starts]
    while len(starts):
        diff_bits = words[left_pos] ^ words[right_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left_pos, right_pos))
        match_ends[starts] = left_pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        left_pos = left_pos[active] + 8
        right_pos = right_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the S-type mask. A run of equal symbols is S-type if the next symbol is greater."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    is_s_type_run = np.append(np.diff(symbols[run_starts]) > 0, False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(symbols)))


def _compute_sort_codes(symbols: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Pack each suffix's first symbol and type into one code. L-type sorts first on equal symbols."""
    return symbols.view(np.uint32) << 1 | is_s_type


def _sort_lms_substrings(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the LMS substrings and a mask of where each tie group starts.

    Each round packs as many additional symbols as fit into one sort key. Reading past the end of a
    substring is safe, because it only breaks ties in true suffix order.
    """
    codes = np.append(_compute_sort_codes(symbols, is_s_type), np.uint32(0))
    bits_per_code = int(codes.max()).bit_length()
    lengths = np.diff(lms_positions, append=len(symbols))
    order = np.arange(len(lms_positions))
    unresolved = np.arange(len(lms_positions))
    is_group_start, depth = order == 0, 0
    while len(unresolved):
        members = order.take(unresolved)
        keys = np.cumsum(is_group_start.take(unresolved)) - 1
        starts = lms_positions.take(members) + depth
        codes_per_key = (63 - int(keys[-1]).bit_length()) // bits_per_code
        for _ in range(codes_per_key):
            keys <<= bits_per_code
            keys |= codes.take(starts, mode="clip")
            starts += 1
        key_order = keys.argsort()
        depth = depth + codes_per_key
        members = members.take(key_order)
        is_new_key = run_start_mask(keys.take(key_order))
        order[unresolved], is_group_start[unresolved] = members, is_new_key
        unresolved = unresolved.compress(
            _is_tied(is_new_key) & (lengths.take(members) >= depth)
        )
    return order, is_group_start


def _break_ties(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Break ties between LMS substrings by recursively building the suffix array of their ranks.

    A comparison ends at the first unique rank, so the recursion only needs the first rank from each
    run of unique ranks.
    """
    is_tied = np.empty(len(order), bool)
    is_tied[order] = _is_tied(is_group_start)
    is_needed = is_tied | np.append(False, is_tied[:-1])
    lms_indexes = np.flatnonzero(is_needed)
    sorted_indexes = np.flatnonzero(is_needed.take(order))
    ranks = np.empty(len(order), np.int32)
    ranks[order.take(sorted_indexes)] = (
        np.cumsum(is_group_start.take(sorted_indexes), dtype=np.int32) - 1
    )
    order[sorted_indexes] = lms_indexes.take(
        build_suffix_array(ranks.take(lms_indexes))
    )
    return order


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket tails and induce the full suffix array."""
    size = len(symbols)
    code_counts = np.bincount(
        _compute_sort_codes(symbols, is_s_type), minlength=2 * int(symbols.max()) + 2
    )
    bucket_sizes = code_counts[::2] + code_counts[1::2]
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    is_l_type_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), code_counts)

    # Suffix 0 has no predecessor and induces nothing, so it is the filler for slots a scan skips.
    slots = np.where(is_l_type_slot, np.int32(_PENDING), np.int32(0))
    lms_symbols = symbols[sorted_lms]
    lms_shifts = bucket_offsets[1:] - np.cumsum(
        np.bincount(lms_symbols, minlength=len(bucket_sizes))
    )
    slots[lms_shifts[lms_symbols] + np.arange(len(sorted_lms))] = sorted_lms
    heads = bucket_offsets[:-1].copy()
    slots[heads[symbols[-1]]] = size - 1
    heads[symbols[-1]] += 1
    _scan(slots, heads, _predecessor_buckets(symbols, ~is_s_type))

    slots = np.where(is_l_type_slot, slots, np.int32(_PENDING))[::-1].copy()
    _scan(slots, size - bucket_offsets[1:], _predecessor_buckets(symbols, is_s_type))
    return slots[::-1].copy()


def _predecessor_buckets(symbols: np.ndarray, type_mask: np.ndarray) -> np.ndarray:
    """Return the symbol before each suffix, or -1 if its predecessor is not in ``type_mask``."""
    return np.append(np.int32(-1), np.where(type_mask[:-1], symbols[:-1], np.int32(-1)))


def _scan(slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """Scan the slots and insert each suffix's predecessor at the head of its bucket.

    No insertion can occur before the first pending slot, so all slots up to it are processed as one
    batch with a counting sort. The result is the same as for a sequential scan.
    """
    indexes = np.arange(len(slots))
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        stop = int(batch.argmin())
        if batch[stop] == _PENDING:
            batch = batch[:stop]
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + _MIN_LOOKAHEAD
        targets = buckets.take(batch)
        inducing = (targets >= 0).nonzero()[0]
        inducing = inducing.take(radix_argsort(targets.take(inducing), len(heads)))
        targets = targets.take(inducing)
        ranks = indexes[: len(inducing)]
        positions = (
            heads.take(targets)
            + ranks
            - np.maximum.accumulate(ranks * run_start_mask(targets))
        )
        slots[positions] = batch.take(inducing) - 1
        np.add.at(heads, targets, 1)

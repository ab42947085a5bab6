"""Vectorized byte-pair encoding (BPE) merges over batches of words.

Each word repeatedly merges its lowest-ranked pair of adjacent symbols (leftmost on ties) until no
pair forms a vocabulary piece. Each round processes all words together on flat arrays.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import to_list_array, flatten_bytes, lengths_to_offsets
from tillstar.llm.piece_model import NO_MERGE, NO_RANK, PieceModel, pair_key

_TOMBSTONE = -1
# Vectorized merging rescans the word for every merge, so its cost is quadratic in word length.
_MAX_VECTORIZED_WORD_LENGTH = 512


def encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each word as token ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
    data, word_offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    symbols = model.symbol_of_code_point[code_points]
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)

    # Split at boundaries that no piece can span, to keep words short in scripts without spaces.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~model.can_join(symbols[:-1], symbols[1:])
    is_boundary[np.searchsorted(char_offsets, word_offsets)] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
    for merge_fn, word_mask in (
        (merge_in_rounds, is_short),
        (merge_by_queue, ~is_short),
    ):
        if word_mask.any():
            symbol_mask = np.repeat(word_mask, lengths)
            symbols[symbol_mask] = merge_fn(
                model, symbols[symbol_mask], lengths[word_mask]
            )

    token_ids = np.full(len(data), _TOMBSTONE, np.int32)
    token_ids[char_offsets] = symbols
    is_unknown = np.repeat(
        symbols >= model.size, np.diff(char_offsets, append=len(data))
    )
    token_ids[is_unknown] = model.byte_ids[data[is_unknown]]
    keep_mask = token_ids != _TOMBSTONE
    return to_list_array(
        token_ids[keep_mask], lengths_to_offsets(keep_mask)[word_offsets]
    )


def merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply BPE merges to concatenated words, storing each piece at its first symbol's index."""
    result = np.full(len(symbols), _TOMBSTONE, np.int32)
    symbols, source_indices = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
    candidates = _find_initial_merge_candidates(model, symbols, lengths)
    shifted_ranks = model.ranks << 32
    positions = np.arange(len(symbols))
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        best_merges = np.minimum.reduceat(
            shifted_ranks[candidates] | positions[: len(symbols)], offsets[:-1]
        )
        has_merge = best_merges >> 32 != NO_RANK
        keep_mask = np.repeat(has_merge, lengths)
        finished_indices = np.flatnonzero(~keep_mask)
        result[source_indices[finished_indices]] = symbols[finished_indices]

        left = best_merges[has_merge] & 0xFFFFFFFF
        symbols[left] = candidates[left]
        candidates[left] = NO_MERGE
        keep_mask[left + 1] = False
        left_with_next = left[left + 2 < offsets[1:][has_merge]]
        candidates[left_with_next] = model.merged(
            symbols[left_with_next], symbols[left_with_next + 2]
        )
        left_with_prev = left[left > offsets[:-1][has_merge]]
        candidates[left_with_prev - 1] = model.merged(
            symbols[left_with_prev - 1], symbols[left_with_prev]
        )

        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        candidates = candidates[keep_indices]
        source_indices = source_indices[keep_indices]
        lengths = lengths[has_merge] - 1
    return result


def merge_by_queue(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply the same merges as ``merge_in_rounds`` using a priority queue, for rare, very long words."""
    merge_table = dict(zip(model.pairs.tolist(), model.pair_pieces.tolist()))
    ranks = model.ranks.tolist()
    result = symbols.tolist()
    candidates = _find_initial_merge_candidates(model, symbols, lengths).tolist()
    word_boundaries = set(lengths_to_offsets(lengths).tolist())
    prev_pos = list(range(-1, len(result)))
    next_pos = list(range(1, len(result) + 1))
    queue = sorted(
        (ranks[piece], pos, piece) for pos, piece in enumerate(candidates) if piece >= 0
    )

    def update_candidate(left: int, right: int) -> None:
        piece = candidates[left] = merge_table.get(
            pair_key(result[left], result[right]), NO_MERGE
        )
        if piece != NO_MERGE:
            heapq.heappush(queue, (ranks[piece], left, piece))

    while queue:
        _, pos, piece = heapq.heappop(queue)
        if candidates[pos] != piece:
            continue
        right_pos = next_pos[pos]
        result[pos], result[right_pos] = piece, _TOMBSTONE
        candidates[pos] = candidates[right_pos] = NO_MERGE
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        if pos not in word_boundaries:
            update_candidate(prev_pos[pos], pos)
        if next_pos[pos] not in word_boundaries:
            update_candidate(pos, next_pos[pos])
    return np.array(result, np.int32)


def _find_initial_merge_candidates(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the piece formed by each symbol and the next in the same word, or ``NO_MERGE``."""
    candidates = model.merged(symbols, np.roll(symbols, -1))
    candidates[np.cumsum(lengths) - 1] = NO_MERGE
    return candidates

"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced index (BSI) stores one unsigned value per row. The first axis holds the bit slices,
least significant first. The last axis holds the words of a bitmap with one bit per row. Any axes
in between are batch dimensions, over which operations are vectorized.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, one bit per row."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx >> 6], word_idx[bit_idx >> 6] * 64 + (bit_idx & 63)


def to_bit_slices(values: np.ndarray, n_slices: int) -> np.ndarray:
    """Build a BSI from the lowest ``n_slices`` bits of ``values``, whose last axis indexes rows."""
    return np.stack([to_bitmaps(values >> bit & 1) for bit in range(n_slices)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two BSIs with the same number of slices. The result has an extra slice for the carry."""
    shape = np.broadcast_shapes(left.shape, right.shape)
    total = np.empty((shape[0] + 1, *shape[1:]), np.uint64)
    carry = total[-1]
    scratch = np.empty(shape[1:], np.uint64)
    carry[...] = 0
    for left_slice, right_slice, sum_slice in zip(left, right, total):
        np.bitwise_xor(
            np.bitwise_xor(left_slice, right_slice, out=scratch), carry, out=sum_slice
        )
        carry &= scratch
        carry |= np.bitwise_and(left_slice, right_slice, out=scratch)
    return total


def subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Precompute all 256 subset sums for each group of eight attributes.

    The input axes are (slice, attribute, word). The output axes are (slice, group, subset, word).
    """
    n_slices, n_attributes, n_words = attributes.shape
    padded = np.pad(attributes, [(0, 3), (0, 0), (0, 0)])
    sums = np.zeros((n_slices + 3, n_attributes // 8, 256, n_words), np.uint64)
    for bit in range(8):
        n_subsets = 1 << bit
        sums[:, :, n_subsets : 2 * n_subsets] = add(
            sums[:, :, :n_subsets], padded[:, bit::8, None]
        )[:-1]
    return sums


def weighted_sums(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the attributes, plus a constant, for each row of ``weights``.

    Each bit of the weights selects attributes, whose ``subset_sums`` are accumulated by
    shift-and-add. The sign bit has negative weight, so its sum is complemented. This negates it up
    to a constant offset that is the same for all rows.
    """

    def sum_for_bit(bit: int) -> np.ndarray:
        subset_masks = np.packbits(weights.T >> bit & 1, axis=0, bitorder="little")
        terms = lookup_table.take(
            subset_masks + 256 * np.arange(len(subset_masks))[:, None], axis=1
        )
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = add(*np.split(terms, 2, axis=1))
        return terms[:, 0]

    lookup_table = sums.reshape(len(sums), -1, sums.shape[-1])
    sign_bit = max(1, int(np.abs(weights).max()).bit_length())
    low_slices = []
    acc = np.pad(sum_for_bit(0), [(0, 1), (0, 0), (0, 0)])
    for bit in range(1, sign_bit + 1):
        low_slices.append(acc[0].copy())
        acc = add(acc[1:], ~sum_for_bit(bit) if bit == sign_bit else sum_for_bit(bit))
    return np.concatenate([low_slices, acc])


def kth_largest(bit_slices: np.ndarray, row_mask: np.ndarray, k: int) -> np.ndarray:
    """Return each BSI's k-th largest value within ``row_mask``, or zero if it has fewer than k rows.

    Scans from the most significant slice down, tracking which rows are known to be greater than
    that value and which are still tied with it.
    """
    greater, tied = np.zeros_like(row_mask), row_mask
    # Use Python integers to avoid overflow, since there can be more than 63 slices.
    values = np.zeros(len(row_mask), object)
    for bitmaps in bit_slices[::-1]:
        tied_ones = tied & bitmaps
        is_set = np.bitwise_count(greater | tied_ones).sum(axis=-1, keepdims=True) >= k
        greater = np.where(is_set, greater, greater | tied_ones)
        tied = np.where(is_set, tied_ones, tied ^ tied_ones)
        values = 2 * values + is_set[:, 0]
    return values


def threshold_mask(
    bit_slices: np.ndarray, row_mask: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Filter ``row_mask`` to rows where each BSI is at or above its non-negative threshold."""
    result = row_mask
    for bit, bitmaps in enumerate(bit_slices):
        is_set = (thresholds[:, None] >> bit & 1).astype(bool)
        result = np.where(is_set, result & bitmaps, result | bitmaps)
    return result & row_mask

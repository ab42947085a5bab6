"""Best-fit-decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class OpenBins:
    """Open bins indexed by free space, for best-fit lookup in O(log capacity) time."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        # Each node stores the maximum free space of any bin in its range, or 0 if there is none.
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin to the index, keyed by its free space."""
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``size`` as ``(bin_id, free_space)``, or return None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != max_free:
            self._largest[node] = max_free
            node, max_free = node // 2, max(max_free, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin ID and offset within that bin.

    Sizes must be between 1 and ``capacity``. Items are placed in descending size order, with ties
    broken by input order.
    """
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = open_bins.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
    return bin_ids, offsets

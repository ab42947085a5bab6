"""A MinHash index for containment search of short items in long texts.

The Jaccard similarity of a short item and a long text is near zero even if the text contains the
entire item. Items are therefore partitioned by size, and for each partition the text is split into
blocks of shingles no larger than that partition's items (based on LSH Ensemble, Zhu et al., 2016).

Consider an item with q shingles, a fraction t of which appear anywhere in a text. For one hash
function, the item's minimum-hash shingle is in the text with probability t. If so, it is also the
minimum of its block of w <= q shingles with probability at least q / (q + w). Each hash function
therefore finds the pair with probability at least t / 2, regardless of text length.

Such a text must also contain one of the item's q - ceil(t q) + 1 rarest shingles, which allows
prefix filtering of the candidates. Items that are too short to sample, or that have a MinHash
shingle shared by many items, are indexed directly by those rarest shingles. This prevents a phrase
common to all items from making them candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstar.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    run_start_mask,
    spans_to_indices,
)

SIGNATURE_SCHEMA = (
    "words binary, width long, level long, shingles array<long>, keys array<long>"
)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts that do not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SAMPLING_THRESHOLD = 8
_MAX_PER_MINHASH = 16


@dataclass(frozen=True)
class ContaminationRule:
    """Match documents that contain at least ``threshold`` of an item's distinct word shingles.

    An item with fewer than ``shingle_words`` words is treated as a single shingle. ``miss_chance``
    bounds the false negative probability for a pair at the threshold; it is lower for closer
    matches. Tasks load the benchmark in blocks whose index uses about ``block_bytes`` of memory.
    The block size does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-9
    block_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and miss chance lie in (0, 1]"
            )

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash function."""
        n_hashes = math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.threshold / 2)
        )
        return _mix_hash(_mix_hash(np.arange(1, n_hashes + 1))) | 1

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles a match may be missing, for each item size."""
        return sizes - np.ceil(self.threshold * sizes - 1e-6).astype(np.int64).clip(
            min=1
        )


class TokenizedTexts:
    """Texts tokenized into lowercase words, split on anything but letters, marks and digits.

    Nulls are treated as empty. In scripts without spaces, each character is a separate word.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.replace_substring_regex(
            texts, _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        normalized = pc.replace_substring_regex(
            normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        encoded = pc.utf8_lower(normalized).fill_null("").cast(pa.binary()).to_pylist()
        self.words = [text.translate(_PUNCTUATION_TO_SPACE) for text in encoded]
        hash_iters = (
            map(xxhash.xxh3_64_intdigest, text.split()) for text in self.words
        )
        hashes_per_text = [np.fromiter(hashes, np.uint64) for hashes in hash_iters]
        self.lengths = np.array([len(hashes) for hashes in hashes_per_text], np.int64)
        self._hashes = np.concatenate([*hashes_per_text, np.zeros(0, np.uint64)])

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of hashes of all ``width``-word shingles, and per-text offsets."""
        hashes = np.zeros(max(0, len(self._hashes) - width + 1), np.uint64)
        for shift in range(width):
            hashes *= _GOLDEN_RATIO
            hashes += self._hashes[shift : shift + len(hashes)]
        counts = (self.lengths - width + 1).clip(min=0)
        starts = spans_to_indices(lengths_to_offsets(self.lengths)[:-1], counts)
        return _mix_hash(hashes[starts]), lengths_to_offsets(counts)


def compute_signatures(items: pa.Array, rule: ContaminationRule) -> pa.Table:
    """Compute one ``SIGNATURE_SCHEMA`` row for each item in a block.

    ``shingles`` are sorted by ascending document frequency within the block. Each item is indexed
    by its ``keys``, in the partition that splits texts into blocks of 2 ** ``level`` shingles of
    the item's ``width``. The keys are shingle hashes at level 0 and MinHash values at other levels.
    """
    texts = TokenizedTexts(items)
    widths = texts.lengths.clip(1, rule.shingle_words)
    hashes_by_width = {
        width: texts.shingle_hashes(width) for width in np.unique(widths)
    }
    item_hashes = (
        (item_idx, *hashes_by_width[width]) for item_idx, width in enumerate(widths)
    )
    shingle_sets = [
        np.unique(hashes[offsets[i] : offsets[i + 1]])
        for i, hashes, offsets in item_hashes
    ]
    vocabulary, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )

    levels = np.zeros(len(items), np.int64)
    sorted_shingles = []
    keys = []
    for item_idx, shingles in enumerate(shingle_sets):
        frequencies = doc_frequencies[np.searchsorted(vocabulary, shingles)]
        sorted_shingles.append(shingles[np.argsort(frequencies, kind="stable")])
        keys.append(sorted_shingles[-1][: rule.spare(np.int64(len(shingles))) + 1])
        if len(shingles) >= _SAMPLING_THRESHOLD:
            min_indices = np.multiply.outer(shingles, rule.multipliers).argmin(axis=0)
            if frequencies[min_indices].max() <= _MAX_PER_MINHASH:
                levels[item_idx] = len(shingles).bit_length() - 1
                keys[-1] = shingles[min_indices] * rule.multipliers
    list_columns = {
        name: to_list_array(
            np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
        )
        for name, arrays in {"shingles": sorted_shingles, "keys": keys}.items()
    }
    return pa.table(
        {"words": texts.words, "width": widths, "level": levels, **list_columns}
    )


class ContainmentIndex:
    """A reusable containment search index over one block of item signatures."""

    def __init__(self, signatures: pa.Table, rule: ContaminationRule) -> None:
        self._rule = rule
        self._words = signatures["words"]
        self._widths = signatures["width"].to_numpy()
        self._shingles, self._offsets = flatten_lists(signatures["shingles"])
        self._sizes = np.diff(self._offsets)
        self._partitions: dict[int, dict[int, _SizePartition]] = {}
        levels = signatures["level"].to_numpy()
        for width, level in set(zip(self._widths.tolist(), levels.tolist())):
            item_indices = np.flatnonzero((self._widths == width) & (levels == level))
            keys, offsets = flatten_lists(signatures["keys"].take(item_indices))
            partition = _SizePartition(keys, np.repeat(item_indices, np.diff(offsets)))
            self._partitions.setdefault(width, {})[level] = partition

    def search(self, texts: TokenizedTexts) -> Iterator[tuple[int, int, float]]:
        """Yield ``(text_idx, item_idx, containment)`` for pairs at or above the threshold.

        Containment is the fraction of the item's distinct shingles that appear in the text. It is
        verified against the actual words, so hash collisions cannot cause false positives.
        """
        for text_idx, hashes, items in self.candidates(texts):
            width = int(self._widths[items[0]])
            filtered_items = self._sifted(items, np.sort(hashes)).tolist()
            if shingles_by_item := {
                i: set(_shingles(self._words[i].as_py(), width)) for i in filtered_items
            }:
                text_shingles = _shingles(texts.words[text_idx], width)
                shared_shingles = (
                    set().union(*shingles_by_item.values()).intersection(text_shingles)
                )
                for item_idx, shingles in shingles_by_item.items():
                    containment = len(shingles & shared_shingles) / len(shingles)
                    if containment >= self._rule.threshold:
                        yield text_idx, item_idx, containment

    def candidates(
        self, texts: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, shingle hashes and candidate items of each text with a hit, per width."""
        for width, partitions in self._partitions.items():
            hashes, offsets = texts.shingle_hashes(width)
            postings_by_text: dict[int, dict[tuple[int, int], np.ndarray]] = {}
            for level, positions, key_indices in self._hits(hashes, partitions):
                # Blocks can span texts, so assign each hit to the text that contains the minimum.
                text_indices = (
                    np.searchsorted(
                        offsets, positions.clip(max=len(hashes) - 1), "right"
                    )
                    - 1
                )
                for packed_pair in np.unique(text_indices << 32 | key_indices).tolist():
                    text_idx, key_idx = divmod(packed_pair, 1 << 32)
                    postings_by_text.setdefault(text_idx, {})[level, key_idx] = (
                        partitions[level].items(key_idx)
                    )
            for text_idx, postings in sorted(postings_by_text.items()):
                items = np.unique(np.concatenate([*postings.values()]))
                yield text_idx, hashes[offsets[text_idx] : offsets[text_idx + 1]], items

    def _hits(
        self, hashes: np.ndarray, partitions: dict[int, _SizePartition]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(hashes):
            return
        if 0 in partitions:
            yield 0, *partitions[0].hits(hashes, hashes)
        if max_level := max(partitions):
            padded = np.pad(hashes, (0, -len(hashes) % (1 << max_level)), "edge")
            for multiplier in self._rule.multipliers:
                minima = permuted = padded * multiplier
                for level in range(1, max_level + 1):
                    minima = np.minimum(minima[::2], minima[1::2])
                    if level in partitions:
                        yield level, *partitions[level].hits(minima, permuted)

    def _sifted(self, items: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
        """Filter candidates against a text's hashes, first by their rarest shingles, then by all."""

        def filter_by_overlap(
            items: np.ndarray, prefix_lengths: np.ndarray
        ) -> np.ndarray:
            item_hashes = self._shingles[
                spans_to_indices(self._offsets[items], prefix_lengths)
            ]
            is_missing = (
                sorted_hashes.take(
                    np.searchsorted(sorted_hashes, item_hashes), mode="clip"
                )
                != item_hashes
            )
            n_missing = np.diff(
                lengths_to_offsets(is_missing)[lengths_to_offsets(prefix_lengths)]
            )
            return items[n_missing <= self._rule.spare(self._sizes[items])]

        items = filter_by_overlap(items, self._rule.spare(self._sizes[items]) + 1)
        return filter_by_overlap(items, self._sizes[items])


class _SizePartition:
    """An inverted index from keys to the items of one size class."""

    def __init__(self, keys: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = pd.Index(keys[order[starts]])
        self._offsets = np.append(starts, len(keys))
        self._items = items.astype(np.int32)[order]

    def hits(
        self, minima: np.ndarray, permuted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle positions and key indices of block minima that match an index key."""
        key_indices = self._keys.get_indexer(minima)
        hit_blocks = np.flatnonzero(key_indices >= 0)
        block_hashes = permuted.reshape(len(minima), -1)
        rows, columns = np.nonzero(block_hashes[hit_blocks] == minima[hit_blocks, None])
        return (
            hit_blocks[rows] * block_hashes.shape[1] + columns,
            key_indices[hit_blocks[rows]],
        )

    def items(self, key_idx: int) -> np.ndarray:
        """Return the posting list of item indices for one key."""
        return self._items[self._offsets[key_idx] : self._offsets[key_idx + 1]]


def _shingles(text: bytes, width: int) -> Iterator[tuple[bytes, ...]]:
    words = text.split()
    return zip(*(islice(words, shift, None) for shift in range(width)))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    values = (values ^ values >> np.uint64(32)) * _GOLDEN_RATIO
    return (values ^ values >> np.uint64(29)).view(np.int64)

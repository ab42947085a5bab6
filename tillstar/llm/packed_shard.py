"""A shard of packed training sequences, stored as two NumPy files."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    positions_within_segments,
)
from tillstar.llm.best_fit import best_fit_decreasing
from tillstar.llm.storage import create_file, open_file

IDS_SUFFIX = ".ids.npy"
LAYOUT_SUFFIX = ".layout.npz"


@dataclass(frozen=True, eq=False)
class PackedShard:
    """Fixed-length sequences. A *segment* is a whole document or a chunk of an oversized one."""

    # One right-padded row per sequence. Position ids restart at 0 for each segment.
    input_ids: np.ndarray
    position_ids: np.ndarray
    # Sequence r contains the segments in the range [first_segments[r], first_segments[r + 1]).
    first_segments: np.ndarray
    # Per segment: its end offset within the sequence, and its source document and offset.
    segment_ends: np.ndarray
    doc_ids: np.ndarray
    lacks_doc_id: np.ndarray
    doc_offsets: np.ndarray

    @classmethod
    def pack(
        cls, documents: pa.Table, length: int, pad_id: int, dtype: np.dtype
    ) -> PackedShard:
        """Pack ``doc_id, ids`` rows into a shard, splitting only documents longer than ``length``."""
        token_ids, offsets = flatten_lists(documents["ids"].combine_chunks())
        if (
            len(token_ids)
            and not 0 <= token_ids.min() <= token_ids.max() <= np.iinfo(dtype).max
        ):
            raise ValueError(
                f"an id does not fit {dtype}; is the vocabulary size right?"
            )
        segments_per_doc = -(-np.diff(offsets) // length)
        doc_indices = np.repeat(np.arange(len(segments_per_doc)), segments_per_doc)
        source_starts = (
            offsets[doc_indices] + positions_within_segments(segments_per_doc) * length
        )
        segment_sizes = np.minimum(offsets[doc_indices + 1] - source_starts, length)
        rows, columns = best_fit_decreasing(segment_sizes, length)

        segments_per_row = np.bincount(rows)
        input_ids = np.full((len(segments_per_row), length), pad_id, dtype)
        position_ids = np.zeros(input_ids.shape, np.min_scalar_type(length - 1))
        positions = np.arange(length, dtype=position_ids.dtype)
        for row, column, start, size in np.stack(
            [rows, columns, source_starts, segment_sizes], 1
        ).tolist():
            input_ids[row, column : column + size] = token_ids[start : start + size]
            position_ids[row, column : column + size] = positions[:size]

        order = np.lexsort([columns, rows])
        doc_ids = documents["doc_id"].take(doc_indices[order])
        return cls(
            input_ids,
            position_ids,
            first_segments=lengths_to_offsets(segments_per_row),
            segment_ends=(columns + segment_sizes)[order].astype(np.int32),
            doc_ids=doc_ids.fill_null(0).to_numpy(),
            lacks_doc_id=doc_ids.is_null().to_numpy(),
            doc_offsets=(source_starts - offsets[doc_indices])[order],
        )

    @classmethod
    def load(cls, uri_prefix: str) -> PackedShard:
        """Load a shard from the files at ``uri_prefix``."""
        with open_file(uri_prefix + IDS_SUFFIX) as ids_file, open_file(
            uri_prefix + LAYOUT_SUFFIX
        ) as layout_file:
            return cls(
                np.load(io.BytesIO(ids_file.read())),
                **np.load(io.BytesIO(layout_file.read())),
            )

    def save(self, uri_prefix: str) -> None:
        """Write ``input_ids`` uncompressed to allow memory mapping, and compress the other arrays."""
        layout = dict(vars(self))
        ids_buffer = io.BytesIO()
        layout_buffer = io.BytesIO()
        np.save(ids_buffer, layout.pop("input_ids"))
        np.savez_compressed(layout_buffer, **layout)
        for suffix, buffer in (
            (IDS_SUFFIX, ids_buffer),
            (LAYOUT_SUFFIX, layout_buffer),
        ):
            with create_file(uri_prefix + suffix) as file:
                file.write(buffer.getbuffer())

    @property
    def filled(self) -> np.ndarray:
        """The number of non-padding tokens in each sequence."""
        return self.segment_ends[self.first_segments[1:] - 1]

    def sequences(self, start: int, stop: int) -> dict[str, pa.Array]:
        """Return the sequences in ``[start, stop)`` as Arrow columns."""
        bounds = self.first_segments[start : stop + 1]
        segment_slice = slice(bounds[0], bounds[-1])
        offsets = bounds - bounds[0]
        row_indices = np.arange(len(bounds))
        token_offsets = row_indices * self.input_ids.shape[1]
        cu_seqlens = np.insert(self.segment_ends[segment_slice], offsets[:-1], 0)
        return {
            "sequence": pa.array(start + row_indices[:-1], pa.int32()),
            "n_tokens": pa.array(self.filled[start:stop]),
            "input_ids": to_list_array(
                self.input_ids[start:stop].astype(np.int32).ravel(), token_offsets
            ),
            "position_ids": to_list_array(
                self.position_ids[start:stop].astype(np.int32).ravel(), token_offsets
            ),
            "cu_seqlens": to_list_array(cu_seqlens, offsets + row_indices),
            "doc_ids": to_list_array(
                pa.array(
                    self.doc_ids[segment_slice], mask=self.lacks_doc_id[segment_slice]
                ),
                offsets,
            ),
            "doc_offsets": to_list_array(self.doc_offsets[segment_slice], offsets),
        }

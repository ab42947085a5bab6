"""Map-side join of numeric annotations to their materialized source rows, which are not shuffled.

Rows materialized with ``monotonically_increasing_id`` are stored in runs of consecutive ids.
Annotations are partitioned by id range, so each task reads only the few partitions that cover its
rows. Unlike a broadcast join, memory use does not grow with the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    positions_within_segments,
    run_start_mask,
)
from tillstar.llm.storage import list_parquet_files, read_block, write_partitioned

_ID_RANGE_BITS = 16
_EMPTY_ANNOTATIONS = pa.schema({"row_id": pa.int64(), "note": pa.int64()}).empty_table()


@dataclass(frozen=True)
class AnnotationStore:
    """Zero or more annotations per row id, stored in a ``folder`` that all tasks can read."""

    folder: str

    @classmethod
    def store(cls, df: DataFrame) -> AnnotationStore:
        """Write (row id, annotation) pairs. Both columns must be non-null longs."""
        range_id = F.shiftright("row_id", _ID_RANGE_BITS)
        keyed = df.toDF(*_EMPTY_ANNOTATIONS.column_names).withColumn(
            "stretch", range_id
        )
        return cls(write_partitioned(keyed, "stretch"))

    def of(self, row_id: Column | str) -> Column:
        """Return a row's annotations in ascending order, with duplicates; an empty array if none."""

        @F.arrow_udf("array<long>")
        def lookup_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.reader(), batches)

        return lookup_annotations(row_id)

    def reader(self) -> Callable[[pa.Array], pa.Array]:
        """Return an executor-side equivalent of ``of`` that caches one id range at a time."""
        load_range = lru_cache(maxsize=1)(self._stretch)

        def lookup(row_ids: pa.Array) -> pa.Array:
            ids = row_ids.to_numpy()
            chunks = [pa.array([], pa.list_(pa.int64()))]
            for run in np.split(
                ids, np.flatnonzero(run_start_mask(ids >> _ID_RANGE_BITS))
            )[1:]:
                stored_ids, values = load_range(int(run[0]) >> _ID_RANGE_BITS)
                starts = np.searchsorted(stored_ids, run)
                counts = np.searchsorted(stored_ids, run, "right") - starts
                matches = values[
                    np.repeat(starts, counts) + positions_within_segments(counts)
                ]
                chunks.append(to_list_array(matches, lengths_to_offsets(counts)))
            return pa.concat_arrays(chunks)

        return lookup

    def _stretch(self, range_id: int) -> tuple[np.ndarray, np.ndarray]:
        blocks = map(read_block, list_parquet_files(self.folder, f"stretch={range_id}"))
        table = pa.concat_tables(
            [_EMPTY_ANNOTATIONS, *blocks], promote_options="default"
        )
        row_ids, values = (column.to_numpy() for column in table.columns)
        order = np.lexsort((values, row_ids.astype(np.uint16)))
        return row_ids[order], values[order]

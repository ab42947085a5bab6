"""Detect documents that contain items from an evaluation benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from tillstar.llm.batches import limit_arrow_batch_size, iter_chunks
from tillstar.llm.columns import attach, unique_column_name, sanitize_utf8
from tillstar.llm.containment import (
    SIGNATURE_SCHEMA,
    ContainmentIndex,
    ContaminationRule,
    TokenizedTexts,
    compute_signatures,
)
from tillstar.llm.storage import repartition_by_weight, read_block, write_shared_blocks

_CHUNK_BYTES = 1 << 19
# Bytes of text to search against one benchmark block before loading the next block.
_BYTES_PER_LOAD = 32 << 20
_INDEX_BYTES_PER_ITEM = 1024
_INDEX_BYTES_PER_TEXT_BYTE = 4


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``matches`` (``item_id, containment`` per matched item) and a ``contaminated`` flag.

    Matching ignores case and punctuation. In scripts without spaces, each character is a word. An
    item shorter than a shingle matches wherever its words appear consecutively, so exclude trivial
    items such as "yes" that occur in every corpus. Null or empty text on either side never matches,
    and long text is not truncated. Duplicate benchmark rows are reported once, and items with a
    null id are reported with that null id. Documents are read once and never shuffled, so duplicate
    rows are preserved and empty input gives empty output. Output columns overwrite input columns of
    the same name.
    """
    temp_col = unique_column_name(documents, "found")
    output_columns = {"matches": F.col(temp_col), "contaminated": F.size(temp_col) > 0}
    return (
        _with_benchmark_matches(documents, benchmark, rule, temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input schema."""
    temp_col = unique_column_name(documents, "found")
    return (
        _with_benchmark_matches(documents, benchmark, rule, temp_col)
        .where(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule, output_col: str
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    matches = _search_blocks(
        _write_signature_blocks(benchmark, rule),
        benchmark.schema["item_id"].dataType,
        rule,
    )
    return attach(documents, F.struct(F.sort_array(matches).alias(output_col)))


def _write_signature_blocks(benchmark: DataFrame, rule: ContaminationRule) -> list[str]:
    """Write signatures for the distinct items, one block per task, and return the file paths."""

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            block = pa.Table.from_batches(batches)
            signatures = compute_signatures(block["text"].combine_chunks(), rule)
            yield from signatures.append_column(
                "item_id", block["item_id"]
            ).to_batches()

    items = benchmark.select("item_id", sanitize_utf8("text").alias("text")).distinct()
    index_bytes = (
        F.octet_length("text").cast("long") * _INDEX_BYTES_PER_TEXT_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    schema = StructType.fromDDL(SIGNATURE_SCHEMA).add(
        "item_id", items.schema["item_id"].dataType
    )
    return write_shared_blocks(
        repartition_by_weight(items, index_bytes, rule.block_bytes).mapInArrow(
            compute_partition_signatures, schema
        )
    )


def _search_blocks(
    block_paths: list[str], id_type: DataType, rule: ContaminationRule
) -> Column:
    result_type = ArrayType(
        StructType().add("item_id", id_type).add("containment", DoubleType())
    )
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def find_contained_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_index(block_path: str) -> tuple[list, ContainmentIndex]:
            signatures = read_block(block_path)
            return signatures["item_id"].to_pylist(), ContainmentIndex(signatures, rule)

        for chunks in _buffer_text_chunks(
            batches, _BYTES_PER_LOAD if len(block_paths) > 1 else 0
        ):
            results = [[[] for _ in chunk.words] for chunk in chunks]
            for item_ids, index in map(load_index, block_paths):
                for chunk, chunk_matches in zip(chunks, results):
                    for text_idx, item_idx, containment in index.search(chunk):
                        chunk_matches[text_idx].append(
                            (item_ids[item_idx], containment)
                        )
            yield pa.array(
                [matches for chunk_matches in results for matches in chunk_matches],
                arrow_type,
            )

    return find_contained_items(sanitize_utf8("text"))


def _buffer_text_chunks(
    batches: Iterator[pa.Array], min_bytes: int
) -> Iterator[list[TokenizedTexts]]:
    """Yield tokenized chunks in groups of at least ``min_bytes``. The last group may be smaller."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        chunks += map(TokenizedTexts, iter_chunks(batch, _CHUNK_BYTES))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield chunks
            chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks

"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array does not fit on one machine, and sharding by document would miss
cross-shard duplicates. Windows are therefore sharded by anchor, so identical windows land in the
same shard, whose suffix array matches them exactly. Hashes are only used to route windows and to
prune those with a unique anchor.

Full texts are never shuffled. They are materialized once, and results are attached as annotations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import let
from tillstar.llm import repeat_tasks
from tillstar.llm.anchors import MAX_WINDOW_LENGTH, choose_anchor_length
from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.columns import id_sort_key, null_to_empty, make_struct
from tillstar.llm.side_notes import AnnotationStore
from tillstar.llm.storage import materialize, compute_num_tasks
from tillstar.operators.partitioning import join_totals

_BUCKET_SCHEMA = "bucket long, entries binary"
_RANGES_SCHEMA = "text_id long, range long"
_RUNS_SCHEMA = "digest binary, runs array<struct<start: int, end: int, earliest: long>>"
_SHARDS_PER_TASK = 64


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_bytes: int = 1 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id, n_bytes, spans, kept`` for every row. ``spans`` holds the maximal removed
    ranges as ``start, end`` UTF-8 byte offsets. ``kept`` holds the remaining bytes, as binary
    because a span boundary can split a character. Windows are matched against the original input
    and never cross document boundaries. Repetition within one document does not trigger removal.

    Null text is treated as empty. Very long texts are searched in full, across all shards. Rows
    with the same id, including duplicate rows, are not deduplicated against each other, and null
    ids sort last. Other columns are ignored, and empty input returns no rows.

    Each task needs 100 to 200 times ``shard_bytes`` of memory and writes its anchors to at most
    ``fan_out`` buckets, with extra hops for a large corpus. Neither parameter affects the result.
    """
    if not 1 <= window <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"the window must have between 1 and {MAX_WINDOW_LENGTH} bytes"
        )
    if fan_out < 2:
        raise ValueError("a task must be able to send to at least two places")
    limit_arrow_batch_size(documents.sparkSession)
    body = null_to_empty("text").cast("binary").alias("body")
    size = F.octet_length("body")
    # Materializing makes the ids stable, so they can be shuffled in place of the texts.
    metadata = {
        "text_id": F.monotonically_increasing_id(),
        "digest": _hash_join_key("body"),
        "size": size,
    }
    df = documents.select("doc_id", id_sort_key("doc_id").alias("rank"), body)
    df = materialize(df.withColumns(metadata))
    texts = df.filter(F.col("size") >= window)

    duplicates = _find_exact_duplicates(texts)
    shared_ranges = _find_shared_ranges(
        texts, AnnotationStore.store(duplicates), window, shard_bytes, fan_out
    )
    occurrences = _extract_passages(texts, shared_ranges, window)
    spans = _find_repeated_spans(
        occurrences, _find_earliest_occurrences(occurrences, window, shard_bytes)
    )
    return (
        df.withColumn(
            "packed", AnnotationStore.store(spans.union(duplicates)).of("text_id")
        )
        .withColumn("spans", _merge_spans(F.col("packed")))
        .select(
            "doc_id",
            size.cast("long").alias("n_bytes"),
            "spans",
            _remove_spans().alias("kept"),
        )
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return a full-length ``text_id, span`` per duplicate of an earlier text; these need no search."""
    ranks = texts.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    duplicate_groups = ranks.filter(F.col("last") > F.col("first"))
    duplicates = join_totals(texts, duplicate_groups, ["digest"]).filter(
        F.col("rank") > F.col("first")
    )
    return materialize(duplicates.select("text_id", _span(F.lit(0), F.col("size"))))


def _find_shared_ranges(
    texts: DataFrame,
    duplicates: AnnotationStore,
    window: int,
    shard_bytes: int,
    fan_out: int,
) -> AnnotationStore:
    """Find the ranges of passages whose anchor occurs more than once, ignoring exact duplicates."""
    windows_per_passage = (window - choose_anchor_length(window)) // 2 + 1
    num_buckets = _estimate_num_shards(texts, "size", shard_bytes * windows_per_passage)
    routing = repeat_tasks.Routing.reaching(num_buckets, fan_out)

    def apply_hop(entries: DataFrame, hops_left: int) -> DataFrame:
        return entries.groupBy("bucket").applyInArrow(
            lambda bucket: repeat_tasks.forward_entries(bucket, routing, hops_left),
            _BUCKET_SCHEMA,
        )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def drop_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(
                pc.equal(pc.list_value_length(lookup_spans(batch["text_id"])), 0)
            )

        lookup_spans = duplicates.reader()
        return repeat_tasks.emit_anchor_entries(
            filter(len, map(drop_duplicates, batches)), window, routing
        )

    entries = texts.select("text_id", "body").mapInArrow(emit_anchors, _BUCKET_SCHEMA)
    entries = reduce(apply_hop, reversed(range(1, routing.hops)), entries)
    ranges = entries.groupBy("bucket").applyInArrow(
        repeat_tasks.shared_passages, _RANGES_SCHEMA
    )
    return AnnotationStore.store(ranges)


def _extract_passages(
    texts: DataFrame, shared_ranges: AnnotationStore, window: int
) -> DataFrame:
    """Return ``text_id, rank, start, passage`` for each shared range."""

    def extract_passage(body: Column, packed: Column) -> Column:
        start = F.shiftright(packed, 16).cast("int")
        length = packed.bitwiseAND(0xFFFF).cast("int") + window - 1
        return make_struct(start=start, passage=F.substring(body, start + 1, length))

    # Spark copies a binary column on every reference, so bind the body once per text.
    passages = let(
        F.col("body"),
        lambda body: F.transform("ranges", lambda x: extract_passage(body, x)),
    )
    annotated = texts.withColumn("ranges", shared_ranges.of("text_id"))
    return materialize(annotated.select("text_id", "rank", F.inline(passages)))


def _find_earliest_occurrences(
    occurrences: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``digest, runs`` with the earliest document for each window of each distinct passage."""

    @F.arrow_udf("long")
    def hash_anchors(passages: pa.Array) -> pa.Array:
        return repeat_tasks.compute_anchor_hashes(passages, window)

    distinct = occurrences.groupBy("passage").agg(F.min("rank").alias("rank"))
    metadata = {"route": hash_anchors("passage"), "size": F.octet_length("passage")}
    passages = materialize(distinct.withColumns(metadata))

    # A phrase that occurs in many different contexts would skew its anchor's shard. Explode
    # those passages into windows and route each window by a hash of all its bytes instead.
    sizes = passages.groupBy("route").agg(F.sum("size").alias("size"))
    skewed_routes = materialize(
        sizes.filter(F.col("size") > shard_bytes).select("route")
    )
    windows = (
        passages.join(skewed_routes, "route", "left_semi")
        .withColumn("skip", F.explode(F.sequence(F.lit(0), F.col("size") - window)))
        .withColumn("piece", F.substring("passage", F.col("skip") + 1, window))
        .withColumns({"route": F.xxhash64("piece"), "size": F.lit(window)})
    )
    non_skewed = passages.join(skewed_routes, "route", "left_anti")
    pieces = non_skewed.withColumns(
        {"skip": F.lit(0), "piece": F.col("passage")}
    ).unionByName(windows)

    num_shards = _estimate_num_shards(pieces, "size", shard_bytes)
    routed = pieces.select(
        F.pmod(F.xxhash64("route"), F.lit(num_shards)).alias("shard"),
        _hash_join_key("passage").alias("digest"),
        "skip",
        F.col("piece").alias("passage"),
        "rank",
    )
    num_tasks = compute_num_tasks(routed.sparkSession, num_shards, _SHARDS_PER_TASK)
    shards = routed.repartition(num_tasks, "shard").groupBy("shard")
    return materialize(
        shards.applyInArrow(
            lambda shard: repeat_tasks.search_shard(shard, window), _RUNS_SCHEMA
        )
    )


def _find_repeated_spans(occurrences: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``text_id, span`` for each run of windows that also occurs in an earlier document."""
    locations = occurrences.select(
        "text_id", "rank", "start", _hash_join_key("passage").alias("digest")
    )
    run, start = F.col("run"), F.col("start")
    return (
        locations.join(runs, "digest")
        .withColumn("run", F.explode("runs"))
        .filter(run.earliest < F.col("rank"))
        .select("text_id", _span(start + run.start, start + run.end))
    )


def _span(start: Column, end: Column) -> Column:
    """Pack two offsets into one long that sorts by ``start``."""
    return (F.shiftleft(start.cast("long"), 32) + end).alias("span")


def _merge_spans(packed: Column) -> Column:
    """Merge overlapping or adjacent sorted spans. Their windows differ, so ends are sorted too."""

    def get_start(span: Column) -> Column:
        return F.shiftright(span, 32).cast("int")

    def get_end(span: Column) -> Column:
        return span.bitwiseAND(0xFFFFFFFF).cast("int")

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(get_end(left) < get_start(right), F.lit(True))

    first_spans = F.filter(packed, lambda span, i: has_gap(F.get(packed, i - 1), span))
    last_spans = F.filter(packed, lambda span, i: has_gap(span, F.get(packed, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: make_struct(start=get_start(first), end=get_end(last)),
    )


def _remove_spans() -> Column:
    """Return the bytes of ``body`` outside ``spans``."""
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.octet_length("body"))

    def slice_body(body: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(body, start + 1, end - start)
        )

    # concat_ws only accepts strings. Both it and the casts copy bytes without decoding them.
    return F.concat_ws("", let(F.col("body"), slice_body).cast("array<string>")).cast(
        "binary"
    )


def _estimate_num_shards(df: DataFrame, size_col: str, target_size: int) -> int:
    """Return a shard count that limits shards to about ``target_size`` and uses every core."""
    return compute_num_tasks(
        df.sparkSession, df.agg(F.sum(size_col)).first()[0], target_size
    )


def _hash_join_key(col_name: str) -> Column:
    """Return the first 128 bits of the column's SHA-256 as a compact join key."""
    return F.unhex(F.left(F.sha2(col_name, 256), F.lit(32)))

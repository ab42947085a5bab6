"""Near-duplicate detection using 64-bit SimHash fingerprints (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal
from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.columns import id_sort_key, null_to_empty, unique_column_name
from tillstar.llm.components import find_component_roots
from tillstar.llm.storage import materialize
from tillstar.operators.partitioning import join_totals, splittable_join

FINGERPRINT_BITS = 64
SEED = 42
_BUCKET_KEYS = ["mask", "key"]
# Similar fingerprints match on at least this many blocks, and each such combination is a join key.
# Three of five blocks cover 38 bits, so collisions are rare even among billions of fingerprints.
_MATCHING_BLOCKS = 3
_SHINGLES_PER_BATCH = 2**16 - 1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0
    and are linked like any other. Very long texts are not truncated, and duplicate rows are
    preserved. Rows with a null id are still clustered, and a cluster with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    ``bucket_size`` does not affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    fingerprints = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words))
    )
    members = _cluster_fingerprints(fingerprints, "doc_id", max_distance, bucket_size)
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    labeled = join_totals(members, component_ids, ["root"])
    return fingerprints.join(labeled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` cluster.

    The row with the smallest ``doc_id`` is kept, with null ids sorting last. Ties are broken by a
    hash of the row's values, and identical rows are deduplicated.

    The rows to drop are computed on a narrow projection. The documents are shuffled once for the
    anti join, or not at all if the drop list is small enough for Spark to broadcast.
    """
    limit_arrow_batch_size(documents.sparkSession)
    keys = {
        unique_column_name(documents, "id"): id_sort_key("doc_id"),
        unique_column_name(documents, "text_hash"): F.xxhash64(null_to_empty("text")),
    }
    keyed = documents.withColumns(keys)
    fingerprints = materialize(keyed.select(*keys, fingerprint("text", shingle_words)))
    key = F.struct(*keys)
    members = _cluster_fingerprints(
        fingerprints.withColumn("key", key), "key", max_distance, bucket_size
    )
    canonical_keys = members.groupBy("root").agg(F.min("first").alias("key"))
    duplicate_keys = materialize(
        fingerprints.select(*keys, F.lit(False).alias("stays"))
        .union(canonical_keys.select("key.*", F.lit(True)))
        .groupBy(*keys)
        .agg(
            F.bool_or("stays").alias("stays"),
            F.count_if(~F.col("stays")).alias("copies"),
        )
        .filter(~F.col("stays") | (F.col("copies") > 1))
    )
    deduped = keyed.join(duplicate_keys, [*keys], "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = splittable_join(keyed, tied_keys, [*keys], "left_semi")
        deduped = deduped.union(_deduplicate_by_keys(tied_rows, [*keys]))
    return deduped.drop(*keys)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle of
    ``shingle_words`` words, or the whole text if shorter, is hashed with XXH64. An output bit is
    set if it is set in more than half of those hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(null_to_empty(text).cast("binary")).alias("fingerprint")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return all ``left, right`` pairs of distinct fingerprints within ``max_distance`` bits.

    Pairs may repeat. With the bits split into ``max_distance + 3`` blocks, similar fingerprints
    match on at least three. Buckets larger than ``bucket_size`` are not compared pairwise, but are
    split on their remaining bits until every bucket is small enough or cannot be split further.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - _MATCHING_BLOCKS:
        raise ValueError(
            f"the distance must lie between 0 and {FINGERPRINT_BITS - _MATCHING_BLOCKS}"
        )
    masks = _refine_mask(0, max_distance, _MATCHING_BLOCKS)
    entries = _assign_buckets(fingerprints, array_literal(masks, "long"))
    pairs = []
    while True:
        is_splittable = F.bit_count(F.bitwise_not("mask")) > max_distance
        sizes = entries.filter(is_splittable).groupBy(*_BUCKET_KEYS).count()
        skewed_buckets = materialize(sizes.filter(F.col("count") > bucket_size))
        # Safe to collect: the set of possible masks depends on the parameters, not the data.
        masks = [row.mask for row in skewed_buckets.select("mask").distinct().collect()]
        if not masks:
            return reduce(
                DataFrame.union,
                [*pairs, _verify_candidate_pairs(entries, max_distance)],
            )
        non_skewed = splittable_join(entries, skewed_buckets, _BUCKET_KEYS, "left_anti")
        pairs.append(_verify_candidate_pairs(non_skewed, max_distance))
        refined_masks = F.map_from_arrays(
            array_literal(masks, "long"),
            array_literal(
                [_refine_mask(mask, max_distance, 1) for mask in masks], "array<long>"
            ),
        )
        skewed = entries.join(skewed_buckets, _BUCKET_KEYS, "left_semi")
        entries = materialize(
            _assign_buckets(skewed, refined_masks[F.col("mask")]).distinct()
        )


def _cluster_fingerprints(
    df: DataFrame, key: str, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum key (``first``) and cluster ``root``."""
    distinct = materialize(df.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = find_component_roots(
        find_similar_pairs(distinct, max_distance, bucket_size)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _deduplicate_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key. Spark applies the limit before the shuffle, so duplicates cause no skew."""
    rank_col = unique_column_name(df, "place")
    hashed = df.withColumn(rank_col, F.xxhash64(F.to_json(F.struct("*"))))
    ranked = hashed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(rank_col))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in _hash_shingles(text.lower().split(), shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _hash_shingles(words: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    width = max(1, min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    for remaining in range(len(words) - width + 1, 0, -_SHINGLES_PER_BATCH):
        yield np.fromiter(hashes, "<u8", min(remaining, _SHINGLES_PER_BATCH))


def _refine_mask(mask: int, max_distance: int, matching_blocks: int) -> list[int]:
    """Extend a mask so that similar fingerprints matching on it match on at least one extension."""
    # The top bit of a signed integer has a negative value.
    bits = [
        *(1 << i for i in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    free_bits = [bit for bit in bits if not mask & bit]
    num_blocks = max_distance + matching_blocks
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    return [mask + sum(subset) for subset in combinations(blocks, matching_blocks)]


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left_df, right_df = (
        entries.withColumnRenamed("fingerprint", side) for side in ("left", "right")
    )
    left, right = F.col("left"), F.col("right")
    is_similar = (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    return left_df.join(right_df, _BUCKET_KEYS).filter(is_similar).select(left, right)

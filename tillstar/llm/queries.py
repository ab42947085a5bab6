"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import settings
from tillstar.llm.chat import format_conversations
from tillstar.llm.chat_audit import compute_conversation_digests
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.lexical_search import build_lexical_index, search_lexical_index
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.packing import read_packed_sequences, write_packed_sequences
from tillstar.llm.pii import pseudonymize
from tillstar.llm.quality import assess_quality
from tillstar.llm.repair_audit import audit_repairs
from tillstar.llm.repeats import remove_repeated_passages
from tillstar.llm.simhash import group_near_duplicates
from tillstar.llm.storage import read_table
from tillstar.llm.tokenization import encode_and_verify, encode_documents
from tillstar.llm.turn_repair import plan_repairs, apply_repairs
from tillstar.llm.vector_search import (
    build_vector_index,
    quantize_embeddings,
    search_vector_index,
)
from tillstar.llm.warc import read_archives, resolve_revisits, write_archives
from tillstar.sources.scratch import new_scratch_path

# Equivalent DuckDB SQL for some of the queries.
CHAT_ROUND_TRIP_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256,
       length(whole) + n_turns * length('<|im_start|><|im_end|>')
           + len(regexp_extract_all(whole, '\\|<\|im_(start|end)\|>')) AS formatted_chars
FROM joined
"""
BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER () AS all_terms,
           count(DISTINCT id) OVER () AS all_documents
    FROM terms WHERE NOT is_item GROUP BY id, term
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * all_documents // all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.vector, v.vector)]), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""


def token_round_trip(
    spark: SparkSession, data: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    model = settings.get_piece_model(model_path)
    return encode_and_verify(
        _read_document_texts(spark, data), model, with_ids=False
    ).drop("round_trips")


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = group_near_duplicates(_read_document_texts(spark, data))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(_read_document_texts(spark, data)).drop("text")


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_repeated_passages(_read_document_texts(spark, data)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession,
    data: str,
    folder: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Encode the documents, write them as packed training sequences, and read those back."""
    folder = folder or new_scratch_path(spark, "sequences")
    model = settings.get_piece_model(model_path)
    write_packed_sequences(
        encode_documents(_read_document_texts(spark, data), model), folder, model.size
    )
    return read_packed_sequences(spark, folder)


def contamination_report(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and maximum containment."""
    contamination = find_contamination(
        _read_document_texts(spark, data), read_table(spark, data, "benchmark")
    )
    max_containment = F.array_max("matches.containment").alias("max_containment")
    return contamination.select("doc_id", "contaminated", max_containment, "matches")


def archive_round_trip(
    spark: SparkSession, data: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and read the records back."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data, "pages"), folder)
    return resolve_revisits(read_archives(spark, folder, with_content=False)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and cleaned text."""
    assessed = assess_quality(_read_document_texts(spark, data)).drop("text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return assessed.select(*leading_cols, *assessed.drop(*leading_cols).columns)


def pseudonymized_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's pseudonymized text and its replacement counts by PII type."""
    return pseudonymize(
        _read_document_texts(spark, data), settings.get_pseudonym_key(spark)
    )


def formatted_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Return each conversation formatted as ChatML, with the spans used for the training loss."""
    return format_conversations(read_table(spark, data, "conversations"))


def chat_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss spans."""
    return compute_conversation_digests(formatted_conversations(spark, data))


def best_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_lexical_index(_read_document_texts(spark, data))
    return search_lexical_index(index, read_table(spark, data, "benchmark"))


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 inner-product matches for each embedding whose id is a multiple of 100."""
    vectors = quantize_embeddings(read_table(spark, data, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return search_vector_index(build_vector_index(vectors), queries)


def repaired_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Return the conversations with invalid turns removed and role order corrected."""
    return apply_repairs(plan_repairs(read_table(spark, data, "conversations")))


def repair_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that repair it."""
    return audit_repairs(plan_repairs(read_table(spark, data, "conversations")))


def _read_document_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents").select("doc_id", "text")

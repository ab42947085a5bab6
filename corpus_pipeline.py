"""Convert raw documents to token ids: clean, deduplicate, decontaminate, pseudonymise and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous one. All but the last preserve the input columns, regardless of column names
or null values. Every stage processes the full text without truncation. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import settings
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.pii import replace_personal_data
from tillstar.llm.quality import filter_by_quality
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.storage import read_table, materialize
from tillstar.llm.tokenization import encode_and_verify
from tillstar.session import build_session


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null ids sort last. All null, empty and blank texts form a single group and are deduplicated to
    one row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms derived from the session's key.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return replace_personal_data(docs, settings.get_pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, their digests, and whether they decode to the original text.

    Duplicate rows are kept. Null text is treated as empty and encodes to just the BOS and EOS ids.
    Other columns are dropped.
    """
    return encode_and_verify(docs, settings.get_piece_model())


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materialising intermediate results as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its output. A secret key is required except in trial mode."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    settings.add_trial_option(parser)
    args = parser.parse_args(argv)
    spark = build_session()
    settings.require_secret_key(spark, parser, args.trial)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r \n",
    "one",
    "Two WORDS",
    "  spaces   before, between and after  ",
    "no break wide\x85next\x1cfile line",
    "nul\x00byte and a replacement � mark",
    "ÉCOLE École école İstanbul STRAẞE",
    "日本語の文章には空白がありません。",
    "astral 𝒳 😀 👩‍👩‍👧 é",
    "▁marks ▁▁ <s> </s> <unk> <0x0A>",
    "windows\r\nline\r\nends\r\n",
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "body",
    "count",
    "digest",
    "fingerprint",
    "found",
    "ids",
    "kept",
    "key",
    "license",
    "matches",
    "n_words",
    "part",
    "payload",
    "pieces",
    "place",
    "quality",
    "rank",
    "RESULT",
    "_result",
    "rewritten",
    "root",
    "size",
    "spans",
    "weight",
    "with.dot",
)
_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of sentences made of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def assert_no_python_udf_or_shuffle(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|Pandas|Exchange", plan)

"""Tests for operator robustness on a cluster, including skewed join keys and malformed UTF-8."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.running import get_physical_plan
from tillstar.llm.__main__ import main
from tillstar.llm.chat import format_conversations
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.simhash import group_near_duplicates
from tillstar.llm.storage import commit_manifest, materialize, compute_num_tasks
from tillstar.llm.tokenization import encode_documents
from tillstar.llm.warc import read_archives, resolve_revisits

NUM_ROWS = 12_000


@pytest.fixture
def numbers(spark, configure):
    """Return a skewed DataFrame with half its rows in ``group`` 0, and disable auto-broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=4).withColumn(
        "group", F.expr("id * (id % 2)")
    )


def test_large_duplicate_group_uses_skew_join(numbers):
    groups_df = group_near_duplicates(
        numbers.selectExpr("id AS doc_id", "string(group) AS text")
    )
    assert groups_df.toArrow()["component_id"].to_pylist().count(0) == NUM_ROWS // 2
    assert "skew=true" in get_physical_plan(groups_df)


def test_heavily_revisited_page_uses_skew_join(numbers):
    records_df = numbers.selectExpr(
        "id AS page_id",
        "string(id) AS record_id",
        "if(id = group, 'response', 'revisit') AS record_type",
        "string(nullif(group, id)) AS refers_to",
        "string(group) AS payload_digest",
    )
    resolved_df = resolve_revisits(records_df)
    assert (
        resolved_df.toArrow()["original_page_id"].to_pylist().count(0)
        == NUM_ROWS // 2 - 1
    )
    assert "skew=true" in get_physical_plan(resolved_df)


def test_task_count_scales_with_input_and_is_at_least_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert [compute_num_tasks(spark, total, 64) for total in (None, 1, 64_000_001)] == [
        parallelism,
        parallelism,
        1_000_001,
    ]


def test_materialize_writes_to_checkpoint_dir_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    files = materialize(spark.range(3).repartition(2)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
    assert original_conf.items() <= spark.conf.getAll.items()


def test_read_archives_rejects_uncommitted_output(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        commit_manifest(
            spark.range(1).selectExpr("string(raise_error('stopped')) AS a"),
            str(tmp_path),
        )
    (tmp_path / "half.warc.zst").write_bytes(b"half written")
    with pytest.raises(FileNotFoundError, match="no finished output"):
        read_archives(spark, str(tmp_path))


def test_malformed_utf8_becomes_a_replacement_character(spark, model, library):
    # The 0xFF byte between "a" and "b" is intentionally invalid UTF-8.
    df = spark.sql(
        "SELECT 1 AS item_id, 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'61FF62') AS text"
    )
    assert encode_documents(df, model, False).select(
        "ids"
    ).first().ids == library.encode("a�b")
    assert find_contamination(df, df).select("matches").first().matches == [(1, 1.0)]
    assert "a�b" in format_conversations(df).first().text


def test_cli_writes_records_and_archive_files(spark, tiny_folder, tmp_path):
    main(
        [
            "archive_round_trip",
            tiny_folder,
            f"{tmp_path}/records",
            "--folder",
            f"{tmp_path}/warc",
        ]
    )
    assert list((tmp_path / "warc").glob("*.warc.zst"))
    pages_df = spark.read.parquet(f"{tiny_folder}/pages.parquet")
    assert spark.read.parquet(f"{tmp_path}/records").count() == pages_df.count()

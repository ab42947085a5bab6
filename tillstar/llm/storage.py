"""Table and file I/O on shared storage that tolerates executor loss."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.partitioning import get_parallelism
from tillstar.sources.files import Folder, escape_glob
from tillstar.sources.scratch import new_scratch_path

MANIFEST_DIR = "manifest"
# Each run writes its manifest to its own directory. This marker points to the committed one.
_SUCCESS_MARKER = f"{MANIFEST_DIR}/finished"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet buffers a whole row group in memory, and by default checks its size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(os.fspath(data_dir))}/{name}.parquet")


def materialize(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back to truncate lineage.

    Upstream shuffle files are no longer needed afterwards, so Spark cleans them up immediately.
    A multi-step job then only needs enough local disk for its largest step.
    Set ``bulky`` if individual rows are megabytes in size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with _enable_shuffle_cleanup(spark):
        df.write.options(
            compression="zstd", **(_SMALL_ROW_GROUP_OPTIONS if bulky else {})
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def write_partitioned(df: DataFrame, partition_col: str) -> str:
    """Write like ``materialize``, but into ``<partition_col>=<value>`` partitions. Return the URI."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "parts")
    with _enable_shuffle_cleanup(spark):
        df.repartition(partition_col).write.parquet(
            path, partitionBy=partition_col, compression="zstd"
        )
    return Folder(spark, path).uri


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_num_splits(total: int | None, split_size: int) -> int:
    """Return the number of splits of ``split_size`` needed to cover ``total``, at least one."""
    return max(1, math.ceil((total or 0) / split_size))


def compute_num_tasks(spark: SparkSession, total: int | None, split_size: int) -> int:
    """Return a task count that limits each task to ``split_size`` and leaves no core idle."""
    return max(compute_num_splits(total, split_size), get_parallelism(spark))


def repartition_by_weight(
    df: DataFrame, weight: Column, target_weight: int
) -> DataFrame:
    """Repartition round-robin so each partition's total weight is about ``target_weight``."""
    df = materialize(df)
    return df.repartition(
        compute_num_splits(df.agg(F.sum(weight)).first()[0], target_weight)
    )


def write_shared_blocks(blocks: DataFrame) -> list[str]:
    """Write each partition as one file that any task can load with ``read_block``.

    Unlike a broadcast, only the file names pass through the driver.
    """
    return sorted(map(unquote, materialize(blocks).inputFiles()))


def read_block(uri: str) -> pa.Table:
    """Read a shared block into an Arrow table from within a task."""
    with open_file(uri) as file:
        return pq.ParquetFile(pa.BufferReader(file.read())).read(use_threads=False)


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's full URI, raising if it already contains committed output."""
    folder = Folder(spark, path)
    if folder.exists(_SUCCESS_MARKER):
        raise FileExistsError(f"{folder.uri} already holds an output")
    return folder.uri


def generate_file_stem() -> str:
    """Generate a file name, without extension, that is unique across tasks and attempts."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and commit the rows they return as the manifest.

    Spark commits exactly one attempt per task, so files from failed or duplicate attempts are not
    listed and stay invisible to readers. The same applies to files from an aborted job, which can
    safely be rerun on the same folder.
    """
    manifest_path = f"{MANIFEST_DIR}/{uuid.uuid4().hex}"
    files.write.parquet(f"{folder}/{manifest_path}")
    Folder(files.sparkSession, folder).create_text(_SUCCESS_MARKER, manifest_path)
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder's committed manifest, which has one row per output file."""
    folder = Folder(spark, path)
    if not folder.exists(_SUCCESS_MARKER):
        raise FileNotFoundError(f"{folder.uri} holds no finished output")
    return spark.read.parquet(
        escape_glob(f"{folder.uri}/{folder.read_text(_SUCCESS_MARKER)}")
    )


def distribute_files(files: DataFrame, per_task: int) -> DataFrame:
    """Repartition a file listing across the cluster, since each tiny row represents a whole file."""
    return files.repartition(
        compute_num_tasks(files.sparkSession, files.count(), per_task)
    )


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file on a shared disk, HDFS or an object store from within a task."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading from within a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def list_parquet_files(uri: str, subfolder: str) -> list[str]:
    """List a subfolder's Parquet files from within a task. Only the subfolder may be missing."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"this executor cannot see {uri}")
    files = filesystem.get_file_info(
        fs.FileSelector(f"{path}/{subfolder}", allow_not_found=True)
    )
    return [
        f"{uri}/{subfolder}/{file.base_name}"
        for file in files
        if file.extension == "parquet"
    ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not percent-encoded, and use the s3a scheme where PyArrow expects s3.
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )

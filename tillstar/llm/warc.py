"""Read and write web archives in the ``.warc.zst`` format."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.columns import id_sort_key, null_to_empty
from tillstar.llm.storage import (
    MANIFEST_DIR,
    create_file,
    distribute_files,
    prepare_output_folder,
    open_file,
    commit_manifest,
    read_manifest,
    materialize,
    generate_file_stem,
)
from tillstar.llm.warc_records import build_page_record, parse_record
from tillstar.llm.zstd_frames import (
    MAX_SPARK_VALUE_BYTES,
    ArchiveError,
    FrameReader,
    start_archive,
)
from tillstar.operators.partitioning import join_totals
from tillstar.sources.files import Folder, escape_glob

ARCHIVE_SUFFIX = ".warc.zst"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)
_BYTES_PER_BATCH = 4 << 20
_SAMPLE_BYTES = 1 << 20
_DICTIONARY_BYTES = 64 << 10


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    with_content: bool = True,
    max_record_bytes: int = MAX_SPARK_VALUE_BYTES,
) -> DataFrame:
    """Read the archives in a folder into a DataFrame with one row per WARC record.

    Archives are listed from the manifest if there is one, and discovered recursively otherwise.
    Each task streams whole files, one record at a time. ``archive`` and ``offset`` locate the
    record's frame. ``with_content`` adds ``headers`` (keyed by lowercase name) and ``payload``.
    Revisit records have no payload of their own; see ``resolve_revisits``.

    In ``strict`` mode, a corrupt record fails the job. Otherwise it produces a row with only its
    location and an ``error``, and reading resumes at the next frame, or at the next file if frame
    boundaries are lost. Records larger than ``max_record_bytes`` are treated as corrupt. The
    default is Spark's value size limit; lower it for untrusted archives to guard against
    decompression bombs, where 1 MB can expand to 30 GB.
    """
    schema = (
        pa.unify_schemas([_RECORD_SCHEMA, _CONTENT_SCHEMA])
        if with_content
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            rows, batch_bytes = [], 0
            for row in _read_archive_rows(uri, max_record_bytes):
                if strict and "error" in row:
                    raise ArchiveError(f"{uri} at byte {row['offset']}: {row['error']}")
                rows.append(row)
                batch_bytes += 1024 + (row.get("payload_bytes") or 0)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = distribute_files(_list_archive_paths(spark, folder), per_task=2)
    records = files.mapInArrow(read_partition, from_arrow_schema(schema))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload and size from its original response, and add ``original_page_id``.

    These columns are null if the referenced response is missing or has a different digest.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    originals = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"), "payload_digest")
        .agg(F.min(F.struct("page_id", *payload_cols)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original = F.col("original")
    revisits = (
        join_totals(
            records.where(is_revisit),
            originals,
            ["refers_to", "payload_digest"],
            "left",
        )
        .withColumns({name: original[name] for name in payload_cols})
        .select(*records.columns, original.page_id.alias("original_page_id"))
    )
    return revisits.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits that refer to it. Each archive has its own zstd
    dictionary and rolls over once it reaches ``archive_bytes``. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Null ids sort last, a hash of the URL breaks
    ties, and duplicate rows produce identical records. Other columns are ignored, and empty input
    produces an empty manifest. A page is never split, even if its archive exceeds the target size.
    Raises an error if the folder already contains committed output.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_page_record(page, timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        while samples := _take_bytes(records, min(_SAMPLE_BYTES, archive_bytes)):
            name = generate_file_stem() + ARCHIVE_SUFFIX
            count = 0
            header, compressor = start_archive(
                samples, _DICTIONARY_BYTES, compression_level
            )
            with create_file(f"{folder}/{name}") as archive:
                size = archive.write(header)
                for record in chain(samples, records):
                    count, size = count + 1, size + archive.write(
                        compressor.compress(record)
                    )
                    if size >= archive_bytes and count >= len(samples):
                        break
            yield pa.record_batch(
                {"archive": [name], "n_records": [count], "n_bytes": [size]}
            )

    limit_arrow_batch_size(pages.sparkSession)
    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    manifest = marked_pages.mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    return commit_manifest(manifest, folder)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and set ``refers_to`` to the original's id for revisits."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    records = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    records = records.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _derive_record_id()
    )
    first_record_id = F.min(
        F.struct(id_sort_key("page_id").alias("order"), "record_id")
    ).record_id
    originals = materialize(
        records.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record_id.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    refers_to = F.nullif("original", "record_id").alias("refers_to")
    joined_df = records.join(originals, "digest", "left")
    return joined_df.select("page_id", "url", "payload", "record_id", refers_to)


def _derive_record_id() -> Column:
    """Derive a deterministic UUID from the page so that task retries write the same id."""
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _list_archive_paths(spark: SparkSession, path: str) -> DataFrame:
    folder = Folder(spark, path)
    if folder.exists(MANIFEST_DIR):
        uri = F.concat(F.lit(f"{folder.uri}/"), "archive")
        return read_manifest(spark, folder.uri).select(uri.alias("path"))
    reader = spark.read.options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder.uri), "binaryFile").select("path")


def _read_archive_rows(uri: str, max_record_bytes: int) -> Iterator[dict]:
    with open_file(uri) as stream:
        reader = FrameReader(stream, max_record_bytes)
        try:
            for frame in reader.frames():
                try:
                    row = parse_record(reader.decode(frame))
                except ArchiveError as error:
                    row = {"error": str(error)}
                yield {"archive": uri, "offset": reader.offset, **row}
        except ArchiveError as error:
            yield {"archive": uri, "offset": reader.offset, "error": str(error)}


def _take_bytes(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    for record in records:
        batch.append(record)
        byte_budget -= len(record)
        if byte_budget <= 0:
            break
    return batch

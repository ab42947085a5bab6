"""Input tables stored as ``<folder>/<table>.parquet`` files or directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import Days
from tillstar.sources.files import escape_glob
from tillstar.sources.tables import TablePart, Table


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only folder of Parquet tables on any file system that Spark can access."""

    spark: SparkSession
    root: str

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table conformed to its declared schema, optionally filtered to ``days``.

        The file schema is validated against the declared one. Passing the declared schema
        to the reader would silently fill a missing column with nulls.
        """
        df = self.spark.read.parquet(f"{escape_glob(self.root)}/{table.name}.parquet")
        return table.within(table.conform(df), days)

    def parts(self, table: Table) -> list[TablePart]:
        """List the table's files, versioned by size and modification time to detect overwrites."""
        path = f"{escape_glob(self.root)}/{table.name}.parquet"
        files = self.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        version = F.concat_ws(":", "length", F.unix_millis("modificationTime"))
        return [
            TablePart(*file, None) for file in files.select("path", version).collect()
        ]

    def read_parts(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given files, including any partition columns inferred from their paths."""
        reader = self.spark.read
        if not parts[0].path.endswith(f"/{table.name}.parquet"):
            reader = reader.option("basePath", f"{self.root}/{table.name}.parquet")
        return table.conform(
            reader.parquet(*(escape_glob(part.path) for part in parts))
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        try:
            self.read(table)
        except AnalysisException as error:
            # An empty directory has no schema to validate yet.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # The default maxFileAge would skip a file moved in with a week-old modification time.
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{escape_glob(self.root)}/{{{table.name}.parquet}}")

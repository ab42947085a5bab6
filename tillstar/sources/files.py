"""Hadoop FileSystem helpers for listing folders and reading and writing small marker files."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCHEME = "file:"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._system.listStatus(self._path(subfolder))
        return [entry.getPath().getName() for entry in entries]

    def partitions(self, subfolder: str, column: str) -> dict[str, str]:
        """Map each partition value of ``column`` under ``subfolder`` to its relative path."""
        prefix = f"{column}="
        names = (name for name in self.names(subfolder) if name.startswith(prefix))
        return {name.removeprefix(prefix): f"{subfolder}/{name}" for name in names}

    def is_same(self, other: Folder) -> bool:
        """Return whether both URIs refer to the same folder, resolving local symlinks."""
        if self.uri.startswith(_LOCAL_SCHEME) and other.uri.startswith(_LOCAL_SCHEME):
            left, right = (
                os.path.realpath(f.uri.removeprefix(_LOCAL_SCHEME))
                for f in (self, other)
            )
            return left == right
        return self.uri == other.uri

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically via rename, or raise ``FileExistsError`` if it exists."""
        target = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.uri}/{name}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

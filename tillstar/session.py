"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Dimensions above the broadcast threshold fall back to a shuffle join. These settings let AQE
    # split partitions skewed by a high-volume store or account.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("tillstar")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no executors outside the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"

"""Matching the runs in a text log to stored runs from earlier, overlapping logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstar.functions.checksums import checksum
from tillstar.operators.differences import null_safe_filter_join
from tillstar.operators.log_parsing import ParsedLog
from tillstar.operators.ordering import assign_keys
from tillstar.sources.scratch import materialize


def align_log(log: ParsedLog, stored: ParsedLog) -> ParsedLog:
    """Renumber a log's runs, reusing stored numbers and continuing the sequence for new runs.

    Runs are matched on timestamp and findings. Identical runs in the same second are matched in
    order, from where the log starts among the stored runs. A run that is truncated on either side
    is matched on its timestamp and the findings present on both sides.
    """
    (max_run_no,) = stored.runs.agg(F.max("run_no")).first()
    if max_run_no is None:
        return log
    runs = _fingerprint_runs(log, log.runs)
    stored_runs = _drop_runs_before_log_start(
        runs, _fingerprint_runs(stored, runs)
    ).withColumnRenamed("run_no", "stored_no")
    exact_matches = materialize(_pair_runs(runs, stored_runs, ["run_at", "contents"]))
    unmatched_runs = runs.join(exact_matches, "run_no", "left_anti")
    candidates = _pair_runs(
        unmatched_runs,
        stored_runs.join(exact_matches, "stored_no", "left_anti"),
        ["run_at"],
    )
    pairs = materialize(
        exact_matches.union(_filter_consistent_pairs(candidates, log, stored)).select(
            "run_no", "stored_no"
        )
    )
    new_runs = runs.join(pairs, "run_no", "left_anti").select("run_no")
    run_mapping = materialize(
        pairs.unionByName(
            assign_keys(new_runs, "stored_no", ["run_no"], max_run_no + 1)
        )
    )
    return ParsedLog(*(_renumber_runs(df, run_mapping) for df in log))


def _fingerprint_runs(log: ParsedLog, timestamps: DataFrame) -> DataFrame:
    """Return the runs at the given timestamps, with a count and checksum of their findings."""
    runs, findings = (
        null_safe_filter_join(df, timestamps, ["run_at"], "left_semi") for df in log[:2]
    )
    fingerprints = findings.groupBy("run_no").agg(
        F.count("*").alias("size"),
        checksum(findings.drop("run_no").columns).alias("contents"),
    )
    return materialize(runs.join(fingerprints, "run_no", "left").fillna({"size": 0}))


def _drop_runs_before_log_start(runs: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Drop stored runs that share the log's first timestamp but precede its first run.

    The log starts at the earliest offset from which both sides have the same runs in the same
    order. Only the runs in that one second are collected to the driver.
    """

    def is_match(stored_run: Row, log_run: Row) -> bool:
        shorter_run, last_run = (
            (stored_run, stored_rows[-1])
            if stored_run.size < log_run.size
            else (log_run, log_rows[-1])
        )
        return stored_run.contents == log_run.contents or (
            stored_run.size != log_run.size and shorter_run is last_run
        )

    timestamp = F.col("run_at").cast("string")
    is_first_timestamp = timestamp == runs.agg(F.min_by(timestamp, "run_no")).first()[0]
    stored_rows, log_rows = (
        df.filter(is_first_timestamp).orderBy("run_no").collect()
        for df in (stored_runs, runs)
    )
    start = next(
        offset
        for offset in range(len(stored_rows) + 1)
        if all(map(is_match, stored_rows[offset:], log_rows))
    )
    return stored_runs.filter(
        ~F.col("run_no").isin([run.run_no for run in stored_rows[:start]])
    )


def _pair_runs(
    runs: DataFrame, stored_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the n-th run per key to the n-th stored run, returning ``run_no, stored_no, common``."""

    def with_join_key(df: DataFrame, run_no_col: str, size_col: str) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(run_no_col))
            .alias("place")
        )
        return df.select(
            F.struct(*keys, row_number).alias("key"),
            run_no_col,
            F.col("size").alias(size_col),
        )

    pairs = with_join_key(runs, "run_no", "size").join(
        with_join_key(stored_runs, "stored_no", "stored_size"), "key"
    )
    return pairs.select(
        "run_no", "stored_no", F.least("size", "stored_size").alias("common")
    )


def _filter_consistent_pairs(
    pairs: DataFrame, log: ParsedLog, stored: ParsedLog
) -> DataFrame:
    """Keep the pairs in which the longer run contains all findings of the shorter one."""
    incoming = _renumber_runs(log.findings, pairs)
    shared = null_safe_filter_join(
        incoming, stored.findings, incoming.columns, "left_semi"
    )
    counts = shared.groupBy(F.col("run_no").alias("stored_no")).count()
    with_counts = pairs.join(counts, "stored_no", "left").fillna({"count": 0})
    return with_counts.filter(F.col("count") == F.col("common")).select(pairs.columns)


def _renumber_runs(df: DataFrame, run_mapping: DataFrame) -> DataFrame:
    """Replace ``run_no`` with its mapped ``stored_no``, or null if the run is not mapped."""
    joined = df.join(run_mapping, "run_no", "left").withColumn(
        "run_no", F.col("stored_no")
    )
    return joined.select(df.columns)

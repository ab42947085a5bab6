"""Parsing the text log of the revenue-drop check into runs and alerts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE
from tillstar.operators.alert_text import (
    AVERAGE_LABEL,
    CLOSING_LINE,
    LAST_WEEK_LABEL,
    NO_ALERTS,
)
from tillstar.operators.ordering import running_totals
from tillstar.sources.scratch import materialize

_AMOUNT_PATTERN = r"(-?[0-9][0-9,]*\.[0-9]{2})"
# One pattern per kind of report line. The legacy format has the shorter header and no blank lines.
# The alert pattern is tried first, since a store name can begin like any other line.
_LINE_PATTERNS = {
    "alert": (
        rf"(.*): {_AMOUNT_PATTERN} vs (?:{AVERAGE_LABEL}|{LAST_WEEK_LABEL}) {_AMOUNT_PATTERN} \((-?[0-9.]+)%\)"
    ),
    "none": NO_ALERTS,
    "run": r"(?:Anomaly check run|Run) at ([0-9-]+ [0-9:]+)",
    "day": r"Checking sales for ([0-9-]+)",
    "section": r"Method ([0-9]) - .*",
    "filler": f"|{CLOSING_LINE}",
}


class ParsedLog(NamedTuple):
    """The runs, findings and unparseable lines of a log, linked by ``run_no``."""

    runs: DataFrame
    findings: DataFrame
    unreadable: DataFrame


def parse_log(lines: DataFrame) -> ParsedLog:
    """Parse the ``line`` column in ``position`` order.

    A finding is an alert, or the ``no anomalies`` line of an empty section (``alert_no`` 0).
    Line numbering is distributed, so neither the log nor a run has to fit in a single partition.
    """
    kind_cases = (
        F.when(F.col("line").rlike(_anchored_pattern(kind)), kind)
        for kind in _LINE_PATTERNS
    )
    indicators = {
        kind: _is_kind(kind).cast("int") for kind in ("run", "section", "alert")
    }
    with_counts = running_totals(
        lines.withColumn("kind", F.coalesce(*kind_cases, F.lit("unknown"))),
        ["position"],
        {"line": F.lit(1), **indicators},
    )
    sequence_numbers = (
        (F.col(f"{kind}_before") + indicator).alias(f"{kind}_no")
        for kind, indicator in indicators.items()
    )
    line_no = (F.col("line_before") + 1).alias("line_no")
    numbered = materialize(
        with_counts.select(line_no, "line", "kind", *sequence_numbers).filter(
            ~_is_kind("filler")
        )
    )

    runs = (
        numbered.filter((_is_kind("run") | _is_kind("day")) & (F.col("run_no") > 0))
        .groupBy("run_no")
        .agg(
            F.min(_extract_field("run", 1).try_cast("timestamp_ntz")).alias("run_at"),
            F.min(_extract_field("day", 1).try_cast("date")).alias("check_date"),
        )
    )
    sections = numbered.filter(_is_kind("section")).select(
        "run_no",
        "section_no",
        _extract_field("section", 1).try_cast("int").alias("method"),
        F.col("alert_no").alias("earlier_alerts"),
    )
    entries = numbered.filter(F.col("kind").isin("alert", "none", "unknown"))
    enriched = entries.join(
        sections.join(runs, "run_no"), ["run_no", "section_no"], "left"
    )
    is_finding = F.isnotnull("method") & ~_is_kind("unknown")
    return ParsedLog(
        runs.select("run_no", "run_at"),
        enriched.filter(is_finding).select(
            "run_no", "run_at", "check_date", "method", *_finding_columns()
        ),
        enriched.filter(~is_finding).select("line_no", "line", "run_no"),
    )


def _finding_columns() -> list[Column]:
    def parse_amount(group: int) -> Column:
        return F.replace(_extract_field("alert", group), F.lit(",")).try_cast(
            TOTAL_TYPE
        )

    section_alert_no = F.col("alert_no") - F.col("earlier_alerts")
    return [
        F.when(_is_kind("alert"), section_alert_no)
        .otherwise(0)
        .cast("int")
        .alias("alert_no"),
        _extract_field("alert", 1).alias("store_name"),
        parse_amount(2).alias("revenue"),
        parse_amount(3).alias("baseline"),
        (_extract_field("alert", 4).try_cast("double") / 100).alias("pct_change"),
    ]


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _extract_field(kind: str, group: int) -> Column:
    return F.when(
        _is_kind(kind), F.regexp_extract("line", _anchored_pattern(kind), group)
    )


def _anchored_pattern(kind: str) -> str:
    return rf"(?s)\A(?:{_LINE_PATTERNS[kind]})\z"

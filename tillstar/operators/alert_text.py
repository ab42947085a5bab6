"""Render the text report of the revenue-drop check as numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, format_timestamp_ntz
from tillstar.functions.parsing import parse_date
from tillstar.operators.drops import DEFAULT_RULE, WEEKDAY_AVERAGE, DropRule
from tillstar.operators.ordering import running_totals

# Report text templates, in output order.
RUN_LINE = "Anomaly check run at %s"
DAY_LINE = "Checking sales for %s"
AVERAGE_TITLE = "Method 1 - same weekday, last %d weeks average"
LAST_WEEK_TITLE = "Method 2 - same day last week (%s)"
ALERT_LINE = "%s: %s vs %s %s (%s%%)"
AVERAGE_LABEL = "avg"
LAST_WEEK_LABEL = "last week"
NO_NAME = "None"
NO_ALERTS = "no anomalies"
CLOSING_LINE = "-" * 40

_RUN_COLUMNS = ("run_id", "run_at", "check_date")
# Section sort keys: the header, one section per method (keyed by method number), then the footer.
_HEADER, _FOOTER = 0, 3


def with_check_date(invocations: DataFrame) -> DataFrame:
    """Add each invocation's ``check_date``, which is null if its ``date_arg`` is malformed.

    An invocation without a date argument checks the day before it ran.
    """
    date_arg = F.col("date_arg")
    run_date = F.when(date_arg.isNull(), F.col("run_at").cast("date")).otherwise(
        parse_date(date_arg)
    )
    return invocations.withColumn("check_date", F.date_sub(run_date, 1))


def render_reports(
    alerts: DataFrame, runs: DataFrame, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Render a report per run (``run_id``, ``run_at``, ``check_date``) as ``line_no`` and ``line``.

    There is one section per method of the rule, with its alerts ordered by store. Line numbering
    is distributed, so no report has to be collected on a single node.
    """
    methods = sorted(set(rule.methods))
    template_text = {
        _HEADER: [
            F.format_string(RUN_LINE, format_timestamp_ntz(F.col("run_at"))),
            F.format_string(DAY_LINE, F.col("check_date").cast("string")),
        ],
        **{method: [F.lit(""), _format_title(method, rule)] for method in methods},
        _FOOTER: [F.lit(CLOSING_LINE)],
    }
    template_structs = (
        F.struct(
            F.lit(section).alias("section"),
            F.lit(position).alias("place"),
            text.alias("line"),
        )
        for section, texts in template_text.items()
        for position, text in enumerate(texts)
    )
    alert_lines = (
        runs.select(*_RUN_COLUMNS, F.explode(F.lit(methods)).alias("method"))
        .join(
            alerts.withColumn("line", _format_alert_line()),
            ["check_date", "method"],
            "left",
        )
        .select(*_RUN_COLUMNS, F.col("method").alias("section"), "store_id", "line")
        .fillna({"line": NO_ALERTS})
    )
    template_lines = runs.select(*_RUN_COLUMNS, F.inline(F.array(*template_structs)))
    return running_totals(
        template_lines.unionByName(alert_lines, allowMissingColumns=True),
        order_by=["section", F.asc_nulls_last("place"), "store_id"],
        measures={"lines": F.lit(1)},
        group_by=["run_id"],
    ).select(
        *_RUN_COLUMNS, (F.col("lines_before") + 1).cast("int").alias("line_no"), "line"
    )


def _format_title(method: int, rule: DropRule) -> Column:
    if method == WEEKDAY_AVERAGE:
        return F.lit(AVERAGE_TITLE % rule.weeks)
    return F.format_string(
        LAST_WEEK_TITLE, F.date_sub("check_date", DAYS_PER_WEEK).cast("string")
    )


def _format_alert_line() -> Column:
    # format_number rounds a double's exact value; "%.2f" would round its shortest decimal form.
    return F.format_string(
        ALERT_LINE,
        F.coalesce("store_name", F.lit(NO_NAME)),
        F.format_number("revenue", 2),
        F.when(F.col("method") == WEEKDAY_AVERAGE, AVERAGE_LABEL).otherwise(
            LAST_WEEK_LABEL
        ),
        F.format_number("baseline", 2),
        F.call_function("format_number", F.col("pct_change") * 100, F.lit("0.0")),
    )

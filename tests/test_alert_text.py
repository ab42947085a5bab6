from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tillstar.jobs.checks import ALERTS
from tillstar.operators.alert_text import render_reports
from tillstar.operators.drops import DEFAULT_RULE, DropRule


def render(spark, alerts, rule=DEFAULT_RULE):
    rows = [
        ("2026-07-17", *alert, (alert[-2] - alert[-1]) / alert[-1]) for alert in alerts
    ]
    run_df = make_df(
        spark,
        "run_id bigint, run_at timestamp_ntz, check_date date",
        [(1, "2026-07-18 06:00:09.75", "2026-07-17")],
    )
    lines = (
        render_reports(make_df(spark, ALERTS, rows), run_df, rule)
        .orderBy("line_no")
        .collect()
    )
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    return [line.line for line in lines]


def test_report_layout(spark, like_a_cluster):
    alerts = [
        (2, 10, None, -1250.5, 100.0),
        (2, 9, "Quay", 1432198.56, 2769742.33),
        (1, 9, "Quay", 1432198.56, 2690975.275),
    ]
    assert render(spark, alerts) == [
        "Anomaly check run at 2026-07-18 06:00:09",
        "Checking sales for 2026-07-17",
        "",
        "Method 1 - same weekday, last 4 weeks average",
        "Quay: 1,432,198.56 vs avg 2,690,975.27 (-46.8%)",
        "",
        "Method 2 - same day last week (2026-07-10)",
        "Quay: 1,432,198.56 vs last week 2,769,742.33 (-48.3%)",
        "None: -1,250.50 vs last week 100.00 (-1350.5%)",
        "-" * 40,
    ]


def test_run_without_alerts_keeps_both_sections(spark):
    lines = render(spark, [])
    assert len(lines) == 9
    assert lines[4] == lines[7] == "no anomalies"


def test_disabled_method_has_no_section(spark):
    lines = render(spark, [], DropRule(weeks=6, methods=(1,)))
    assert lines[3:] == [
        "Method 1 - same weekday, last 6 weeks average",
        "no anomalies",
        "-" * 40,
    ]


@given(
    st.lists(st.tuples(st.integers(-(10**9), 0), st.integers(1, 10**12)), min_size=60)
)
def test_number_formatting_matches_python(spark, cases):
    amounts = [(cents / 100, quarter_cents / 400) for cents, quarter_cents in cases]
    lines = render(
        spark, [(1, store, "S", *pair) for store, pair in enumerate(amounts)]
    )
    assert lines[4:-4] == [
        f"S: {revenue:,.2f} vs avg {mean:,.2f} ({(revenue - mean) / mean * 100:.1f}%)"
        for revenue, mean in amounts
    ]


def test_known_amounts_render_expected_lines(spark):
    # The store names are fictional.
    alerts = [
        (1, 1, "Quay", 1740369.39, 2642780.03),
        (1, 2, "Mill", 1790816.01, 2717214.44),
        (1, 3, "Park", 460184.35, 722825.46),
        (1, 4, "Gate", 432198.56, 690975.27),
        (2, 1, "Mill", 1790816.01, 2815045.57),
        (2, 2, "Park", 460184.35, 859691.01),
        (2, 3, "Gate", 432198.56, 769742.33),
        (2, 4, "Mill", 459240.74, 723238.53),
    ]
    assert [line for line in render(spark, alerts) if " vs " in line] == [
        "Quay: 1,740,369.39 vs avg 2,642,780.03 (-34.1%)",
        "Mill: 1,790,816.01 vs avg 2,717,214.44 (-34.1%)",
        "Park: 460,184.35 vs avg 722,825.46 (-36.3%)",
        "Gate: 432,198.56 vs avg 690,975.27 (-37.5%)",
        "Mill: 1,790,816.01 vs last week 2,815,045.57 (-36.4%)",
        "Park: 460,184.35 vs last week 859,691.01 (-46.5%)",
        "Gate: 432,198.56 vs last week 769,742.33 (-43.9%)",
        "Mill: 459,240.74 vs last week 723,238.53 (-36.5%)",
    ]

"""Tests for log import. All logs, including their store names and corrupt lines, are synthetic."""

from tests.building import assert_rows_equal
from tillstar.jobs.log_import import UNREADABLE_LINES, import_log

LEGACY_FORMAT_LOG = """\
Run at 2025-03-09 02:30:00
Checking sales for 2025-03-08
Method 1 - same weekday, last 4 weeks average
Quay: 1,250.00 vs avg 2,500.00 (-50.0%)
Quay: 1,250.00 vs avg 2,500.00 (-50.0%)
Method 2 - same day last week (2025-03-01)
no anomalies
----------------------------------------
"""
CURRENT_FORMAT_LOG = """\
Anomaly check run at 2025-12-07 06:00:00
Checking sales for 2025-12-06

Method 1 - same weekday, last 4 weeks average
Method 2 - Ünï: 1.00 vs avg 2.00 (-50.0%) : -1.00 vs avg 4.00 (-125.0%)

Method 2 - same day last week (2025-11-29)
None: 0.00 vs last week 0.01 (-100.0%)
: 1.00 vs last week 4.00 (-75.0%)
----------------------------------------
"""


def expected_legacy_rows(run_no):
    run = (run_no, "2025-03-09 02:30", "2025-03-08")
    alert = ("Quay", 1250, 2500, -0.5)
    return [
        (*run, 1, 1, *alert),
        (*run, 1, 2, *alert),
        (*run, 2, 0, None, None, None, None),
    ]


def current(run_no):
    run = (run_no, "2025-12-07 06:00", "2025-12-06")
    return [
        (*run, 1, 1, "Method 2 - Ünï: 1.00 vs avg 2.00 (-50.0%) ", -1, 4, -1.25),
        (*run, 2, 1, "None", 0, "0.01", -1.0),
        (*run, 2, 2, "", 1, 4, -0.75),
    ]


def test_parses_both_formats_and_appends_only_new_runs(warehouse, tmp_path):
    log_path = tmp_path / "old log [1].txt"
    log_path.write_text(LEGACY_FORMAT_LOG, "utf-8-sig", newline="\r\n")
    assert_rows_equal(import_log(str(log_path), warehouse), expected_legacy_rows(1))
    log_path.write_text(
        LEGACY_FORMAT_LOG + LEGACY_FORMAT_LOG + CURRENT_FORMAT_LOG, "utf-8"
    )
    for _ in range(2):
        assert_rows_equal(
            import_log(str(log_path), warehouse),
            expected_legacy_rows(1) + expected_legacy_rows(2) + current(3),
        )
    assert warehouse.read(UNREADABLE_LINES).isEmpty()


def test_preserves_line_order_across_input_partitions(
    warehouse, tmp_path, configure, like_a_cluster
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "log").mkdir()
    for part, num_pairs in enumerate([3, 20]):
        (tmp_path / "log" / f"part-{part}").write_text(
            (LEGACY_FORMAT_LOG + CURRENT_FORMAT_LOG) * num_pairs, "utf-8"
        )
    expected = [
        row
        for run_no in range(1, 47, 2)
        for row in expected_legacy_rows(run_no) + current(run_no + 1)
    ]
    assert_rows_equal(import_log(str(tmp_path / "log"), warehouse), expected)


def test_quarantines_unexpected_lines(warehouse, tmp_path):
    truncated_run = "Run at 2025-03-10 02:30:00\nno anomalies\n"
    corrupt_log = (
        "no anomalies\n"
        + LEGACY_FORMAT_LOG.replace("Method 2", "disk full\nMethod 2")
        + truncated_run
    )
    (tmp_path / "log").write_text(corrupt_log + CURRENT_FORMAT_LOG, "utf-8")
    assert_rows_equal(
        import_log(str(tmp_path / "log"), warehouse),
        expected_legacy_rows(1) + current(3),
    )
    expected_unreadable = [(1, "no anomalies"), (7, "disk full"), (12, "no anomalies")]
    assert_rows_equal(warehouse.read(UNREADABLE_LINES), expected_unreadable)


def write_and_import_log(warehouse, path, *runs):
    path.write_text("".join(runs), "utf-8")
    return import_log(str(path), warehouse)


def test_rotated_log_appends_only_new_runs_with_new_run_numbers(warehouse, tmp_path):
    corrupt_run = CURRENT_FORMAT_LOG.replace("\nMethod 1", "disk full\nMethod 1")
    new_run = LEGACY_FORMAT_LOG.replace("2025-03-09 02:30", "2026-01-01 02:30")
    new_run_rows = [
        (3, "2026-01-01 02:30", *row[2:]) for row in expected_legacy_rows(3)
    ]
    write_and_import_log(warehouse, tmp_path / "first", LEGACY_FORMAT_LOG, corrupt_run)
    for name, runs in {
        "rotated": (corrupt_run, new_run),
        "all": (LEGACY_FORMAT_LOG, corrupt_run, new_run),
    }.items():
        assert_rows_equal(
            write_and_import_log(warehouse, tmp_path / name, *runs),
            expected_legacy_rows(1) + current(2) + new_run_rows,
        )
    assert_rows_equal(warehouse.read(UNREADABLE_LINES), [(11, "disk full")])


def test_completes_truncated_run_and_appends_late_arriving_run(warehouse, tmp_path):
    truncated_run = CURRENT_FORMAT_LOG[: CURRENT_FORMAT_LOG.index("None:")]
    assert_rows_equal(
        write_and_import_log(warehouse, tmp_path / "half", truncated_run),
        current(1)[:1],
    )
    assert_rows_equal(
        write_and_import_log(
            warehouse, tmp_path / "whole", LEGACY_FORMAT_LOG, CURRENT_FORMAT_LOG
        ),
        current(1) + expected_legacy_rows(2),
    )
    assert_rows_equal(
        write_and_import_log(warehouse, tmp_path / "half", truncated_run),
        current(1) + expected_legacy_rows(2),
    )


def test_distinguishes_runs_with_same_timestamp_by_order_and_content(
    warehouse, tmp_path
):
    replay = LEGACY_FORMAT_LOG.replace("03-08", "03-07")
    rerun = LEGACY_FORMAT_LOG.replace("Quay", "Mill")
    write_and_import_log(
        warehouse,
        tmp_path / "first",
        LEGACY_FORMAT_LOG,
        replay,
        LEGACY_FORMAT_LOG,
        replay,
    )
    imported_df = write_and_import_log(
        warehouse, tmp_path / "rotated", replay, rerun, replay, LEGACY_FORMAT_LOG
    )
    runs = imported_df.filter("alert_no = 1").orderBy("run_no").collect()
    actual = [(run.run_no, run.check_date.day, run.store_name[0]) for run in runs]
    assert actual == list(zip(range(1, 8), [8, 7, 8, 7, 8, 7, 8], "QQQQMQQ"))

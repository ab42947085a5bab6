from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import assert_rows_equal, make_df, write_parquet_tables
from tillstar.functions.dates import DateRange
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.periods import Grain
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import CUSTOMERS, LOADED_SALES, SchemaError, Table
from tillstar.sources.warehouse import Warehouse

NOTES = Table("notes", "day date, note string", dated_by="day")


@pytest.fixture
def on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    ("actual", "declared", "fits"),
    [
        ("int", "bigint", True),
        ("int", "decimal(18,2)", True),
        ("decimal(10,1)", "decimal(18,2)", True),
        ("decimal(18,0)", "bigint", True),
        ("decimal(19,0)", "bigint", False),
        ("bigint", "int", False),
        ("bigint", "decimal(18,2)", False),
        ("decimal(18,3)", "decimal(18,2)", False),
        ("double", "decimal(18,2)", False),
        ("string", "date", False),
        ("timestamp_ntz", "date", False),
    ],
)
def test_conform_allows_only_lossless_type_widening(spark, actual, declared, fits):
    df = make_df(spark, f"extra int, X {actual}", [])
    table = Table("t", f"x {declared}")
    if fits:
        assert table.conform(df).dtypes == [("x", declared)]
    else:
        with pytest.raises(SchemaError, match="does not fit"):
            table.conform(df)


def test_read_rejects_file_with_missing_column(spark, tmp_path):
    folder = write_parquet_tables(
        tmp_path, {Table("customers", "customer_id bigint"): [(1,)]}
    )
    with pytest.raises(SchemaError, match="customer_segment is missing"):
        ParquetFolder(spark, folder).read(CUSTOMERS)


def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path):
    folder = write_parquet_tables(tmp_path / "in [1] {a}", {CUSTOMERS: [(1, "Web")]})
    warehouse = Warehouse(spark, str(tmp_path / "out [1] {a} 100%"))
    with warehouse.edit() as txn:
        txn.replace(CUSTOMERS, ParquetFolder(spark, folder).read(CUSTOMERS))
    assert_rows_equal(warehouse.read(CUSTOMERS), [(1, "Web")])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_failed_transaction_leaves_warehouse_unchanged(spark, warehouse):
    with warehouse.edit() as txn:
        txn.replace(NOTES, make_df(spark, NOTES, [("2025-01-01", "old")]))
    with pytest.raises(SchemaError), warehouse.edit() as txn:
        txn.replace(NOTES, make_df(spark, NOTES, [("2025-01-01", "new")]))
        txn.marks["done"] = True
        txn.append(CUSTOMERS, spark.range(1))
    assert_rows_equal(warehouse.read(NOTES), [("2025-01-01", "old")])
    assert warehouse.current().marks == {}


def test_superseded_version_stays_readable_and_stale_folders_are_listed_as_unused(
    spark, warehouse
):
    with warehouse.edit() as txn:
        txn.replace(
            NOTES, make_df(spark, NOTES, [("2025-01-01", "a"), ("2025-02-01", "b")])
        )
    previous_version = warehouse.current()
    assert warehouse.unused_folders() == []
    with warehouse.edit() as txn:
        txn.replace_periods(NOTES, {"2025-02-01"}, make_df(spark, NOTES, []))
    assert_rows_equal(warehouse.read(NOTES), [("2025-01-01", "a")])
    assert previous_version.read(NOTES).count() == 2
    unused = [
        Path(folder.removeprefix("file:")) for folder in warehouse.unused_folders()
    ]
    empty_write_dir, old_february_dir = sorted(
        unused, key=lambda folder: len(folder.parts)
    )
    assert list(empty_write_dir.rglob("*.parquet")) == []
    assert old_february_dir.name == "period=2025-02-01"


def test_concurrent_write_conflict_rejects_later_commit(warehouse):
    with pytest.raises(
        RuntimeError, match="another job"
    ), warehouse.edit() as slower_txn:
        slower_txn.marks["winner"] = "slower"
        with warehouse.edit() as faster_txn:
            faster_txn.marks["winner"] = "faster"
    assert warehouse.current().marks == {"winner": "faster"}


@pytest.mark.parametrize(("grain", "files"), [("day", 2), ("week", 1), ("month", 2)])
def test_date_range_read_prunes_partitions(spark, tmp_path, grain, files):
    days = ["2024-11-30", "2024-12-30", "2024-12-31", "2025-01-01", "2025-02-01", None]
    with Warehouse(spark, str(tmp_path), grain).edit() as txn:
        txn.replace(NOTES, make_df(spark, NOTES, [(day, "") for day in days]))
    reopened = Warehouse(spark, str(tmp_path))
    new_year_df = reopened.read(NOTES, DateRange.starting(date(2024, 12, 31), 2))
    assert_rows_equal(new_year_df, [("2024-12-31", ""), ("2025-01-01", "")])
    assert len(new_year_df.inputFiles()) == files
    assert reopened.read(NOTES).count() == len(days)


def test_grain_around_includes_adjacent_periods():
    assert Grain.MONTH.around({"2025-01-01"}, after=28) == {"2025-01-01", "2025-02-01"}
    assert Grain.MONTH.around({"9999-12-01", "undated"}, after=9) == {
        "9999-12-01",
        "undated",
    }
    assert Grain.WEEK.around({"2024-01-08"}, before=1) == {"2024-01-01", "2024-01-08"}
    assert Grain.DAY.around({"2024-03-01"}, 1, 1) == {
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
    }

"""Test helpers for running jobs concurrently, recording query plans and injecting faults."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from tillstar.sources.warehouse import Warehouse

# Plan small tables like large ones: disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[object, Future]:
    """Call ``run_case`` on the ``case`` of every selected test that uses the requesting fixture.

    On small tables Spark spends most of its time in single-threaded query planning, so running
    several cases concurrently takes little longer than running one.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        item.callspec.params["case"] for item in test_items if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def opened_files() -> Iterator[set[str]]:
    """Record the input files of every Parquet read."""
    files = set()
    original_read = DataFrameReader.parquet

    def read_and_record(reader: DataFrameReader, *paths: str) -> DataFrame:
        df = original_read(reader, *paths)
        files.update(df.inputFiles())
        return df

    with patch.object(DataFrameReader, "parquet", read_and_record):
        yield files


class Stopped(Exception):
    """Raised to simulate a process crash."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that simulates a crash just before or just after publishing a given edition."""

    def __init__(self, spark, root, before_edition=None, after_edition=None):
        super().__init__(spark, root)
        self.before_edition = before_edition
        self.after_edition = after_edition

    @contextmanager
    def edit(self):
        next_edition = self.edition_number() + 1
        with super().edit() as draft:
            yield draft
            if next_edition == self.before_edition:
                raise Stopped
        if next_edition == self.after_edition:
            raise Stopped

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tests.awkward import generate_edge_case_tables
from tests.building import write_parquet_tables
from tests.running import CLUSTER_LIKE_CONF
from tillstar.session import build_session
from tillstar.sources.warehouse import Warehouse

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_folder(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def chain_folder(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables()},
    )


@pytest.fixture(params=["chain_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)

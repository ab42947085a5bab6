"""Check every catalogue query's plans, and its results against DuckDB where equivalent SQL exists."""

import re

import pytest

from tests.comparing import assert_matches_sql
from tests.running import (
    CLUSTER_LIKE_CONF,
    get_physical_plan,
    recorded_plans,
    run_cases_concurrently,
)
from tillstar.plans import sql
from tillstar.plans.catalogue import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.list_statement_names()]
ORDERED_QUERIES = {
    "sales_by_category",
    "monthly_revenue",
    "top_products",
    "regional_performance",
    "anomaly_check",
    "anomaly_report",
}


@pytest.fixture(scope="module")
def chain_runs(request, spark, chain_folder):
    """Return each query's result, plus the physical plans of all results and writes."""

    def run_query(name):
        result_df = QUERIES[name](spark, chain_folder)
        plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    with recorded_plans() as plans:
        return run_cases_concurrently(request, run_query), plans


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_folder):
    session = spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return run_cases_concurrently(
        request, lambda name: QUERIES[name](session, awkward_folder).toArrow()
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_folder):
    return run_cases_concurrently(
        request, lambda name: QUERIES[name](spark, empty_folder).toArrow()
    )


@pytest.mark.parametrize("case", QUERIES)
def test_query_results_on_two_years_of_chain_data(case, chain_runs, chain_folder):
    futures, _ = chain_runs
    actual = futures[case].result()
    if case in QUERIES_WITH_SQL:
        assert_matches_sql(
            actual, chain_folder, sql.load_statement(case), case in ORDERED_QUERIES
        )
    assert actual.num_rows > 0


def test_plans_have_no_cross_joins_python_udfs_or_global_windows(chain_runs):
    _, plans = chain_runs
    if not plans:
        pytest.skip("no query was selected")
    for plan in plans:
        assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)
        assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("case", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_in_dst_time_zone(
    case, awkward_runs, awkward_folder
):
    actual = awkward_runs[case].result()
    assert_matches_sql(
        actual, awkward_folder, sql.load_statement(case), case in ORDERED_QUERIES
    )

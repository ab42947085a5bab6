import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.building import assert_rows_equal, make_df
from tests.running import recorded_plans
from tillstar.operators.affinity import _partition_lines_by_visit, product_pair_affinity
from tillstar.sources.tables import PRODUCTS, SALES


def compute_affinity(spark, visits, **options):
    lines = [
        ("2025-01-01", 1, item, n, 1, 1)
        for n, visit in enumerate(visits)
        for item in visit
    ]
    product_rows = {(line[2], None, None, None) for line in lines}
    sales = make_df(spark, SALES, lines)
    products = make_df(spark, PRODUCTS, product_rows)
    return {
        row[:2]: row[2:]
        for row in product_pair_affinity(sales, products, **options).collect()
    }


@pytest.mark.parametrize("basket_size", [1, 4, 20, 1000])
def test_affinity_matches_brute_force_for_any_basket_size(
    spark, like_a_cluster, basket_size
):
    rng = random.Random(3)
    sizes = [1, 2, 3, 4] * 60 + [12, 15, 25, 30, 40]
    visits = [rng.choices(range(40), k=size) for size in sizes]

    pair_counts = Counter(
        pair for visit in visits for pair in combinations(sorted(set(visit)), 2)
    )
    item_counts = Counter(item for visit in visits for item in set(visit))
    assert compute_affinity(spark, visits, basket_size=basket_size) == {
        (a, b): (
            count,
            pytest.approx(count * len(visits) / (item_counts[a] * item_counts[b])),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    }


def test_oversized_visit_is_not_exploded_into_pairs(spark):
    five_billion_pair_visit = range(100_000)
    assert compute_affinity(spark, [five_billion_pair_visit, [7, 8], [9]]) == {
        (7, 8): (2, pytest.approx(1.5))
    }


def test_sales_lines_are_shuffled_once_and_sorted_once(spark):
    with recorded_plans() as plans:
        assert compute_affinity(spark, [[1, 2, 2]] * 10_000) == {(1, 2): (10_000, 1)}
    (plan,) = plans
    assert len(re.findall("Exchange hashpartitioning.*customer_id", plan)) == 1
    assert plan.count("Sort [") == 1
    assert "ObjectHashAggregate" not in plan


def test_partition_size_is_bounded_with_skewed_visit(spark):
    uniform_rows = [("2025-01-01", 1, 1, customer, 1, 1) for customer in range(20_000)]
    skewed_rows = [("2025-01-01", 1, product, 0, 1, 1) for product in (1, 2)] * 2500
    sales = make_df(spark, SALES, uniform_rows + skewed_rows)
    products = make_df(spark, PRODUCTS, [(1, None, None, None), (2, None, None, None)])
    partitioned_df = _partition_lines_by_visit(sales, products, lines_per_task=1000)
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 1000
    )


def test_ignores_duplicate_and_invalid_lines(spark, like_a_cluster):
    valid_rows = [
        ("2025-01-01", 1, item, customer, 1, 1)
        for customer in range(500)
        for item in (1, 2)
    ]
    null_keys = [(None, 1, 0), ("2025-01-01", None, 0), ("2025-01-01", 1, None)]
    invalid_rows = [
        (day, store, item, customer, 1, 1)
        for day, store, customer in null_keys
        for item in (1, 2)
    ]
    invalid_items = [(None, 1), (99, 1), (3, 0), (3, -1), (3, None)]
    invalid_rows += [
        ("2025-01-01", 1, item, n, units, 1)
        for item, units in invalid_items
        for n in (0, 1, 900)
    ]
    single_item_visit = [("2025-01-02", 1, 3, 0, 1, None)]
    products = make_df(
        spark, PRODUCTS, [(item, None, None, None) for item in (1, 1, 2, 3, None)]
    )
    sales = make_df(spark, SALES, (valid_rows + invalid_rows + single_item_visit) * 2)
    assert_rows_equal(
        product_pair_affinity(sales, products), [(1, 2, 500, 500 / (500 * 500 / 501))]
    )
    assert_rows_equal(product_pair_affinity(make_df(spark, SALES, []), products), [])

import pytest

from tests.building import assert_rows_equal, make_df
from tillstar.operators import reports
from tillstar.sources.tables import PRODUCTS, SALES, STORES


@pytest.fixture
def stores(spark):
    regions = {1: "North", 2: "North", 3: "North", 4: "South"}
    return make_df(
        spark,
        STORES,
        [(store_id, "Shop", region, "Ashby") for store_id, region in regions.items()],
    )


@pytest.fixture
def products(spark):
    return make_df(
        spark,
        PRODUCTS,
        [
            (1, "Phone", "Mobiles", 100),
            (2, "Phone", "Mobiles", 120),
            (3, "Cable", "Accessories", 5),
            (4, "Screen", "TVs", 300),
        ],
    )


@pytest.fixture
def sales(spark):
    return make_df(
        spark,
        SALES,
        [
            ("2024-01-31", 1, 1, 1, 2, "200.00"),
            ("2024-02-01", 2, 2, 2, 1, "120.01"),
            ("2024-02-29", 4, 3, 1, 10, "50.00"),
            ("2024-04-01", 1, 3, 3, 4, "20.00"),
            ("2024-04-01", 99, 1, 1, 1, "100.00"),
            ("2024-04-02", 4, 99, 1, 1, "7.00"),
        ],
    )


def test_sales_by_category_excludes_unknown_and_unsold_products(sales, products):
    expected = [("Mobiles", "420.01", 4, 3), ("Accessories", "70.00", 14, 2)]
    assert_rows_equal(
        reports.sales_by_category(sales, products), expected, ordered=True
    )


def test_monthly_revenue_omits_months_without_sales(sales):
    expected = [
        ("2024-01-01", "200", 1),
        ("2024-02-01", "170.01", 2),
        ("2024-04-01", "127", 3),
    ]
    assert_rows_equal(reports.monthly_revenue(sales), expected, ordered=True)


def test_top_products_groups_by_name_and_category(sales, products):
    expected = [
        ("Phone", "Mobiles", "420.01", 4),
        ("Cable", "Accessories", "70.00", 14),
    ]
    assert_rows_equal(reports.top_products(sales, products), expected, ordered=True)


def test_top_products_sorts_null_revenue_first_and_breaks_ties_by_name(spark, products):
    amounts = {1: "5", 3: "5", 4: None}
    sales_df = make_df(
        spark,
        SALES,
        [(None, 1, product_id, 1, 1, amount) for product_id, amount in amounts.items()],
    )
    top_products_df = reports.top_products(sales_df, products, n=2).select(
        "product_name"
    )
    assert_rows_equal(top_products_df, [("Screen",), ("Cable",)], ordered=True)


def test_regional_average_counts_only_stores_with_sales_and_rounds_half_up(
    sales, stores
):
    expected = [("North", "340.01", 7, 3, "170.01"), ("South", "57.00", 11, 2, "57.00")]
    assert_rows_equal(
        reports.regional_performance(sales, stores), expected, ordered=True
    )

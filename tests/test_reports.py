"""Edge-case tests for report sections and analytics, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import make_sale
from tillhouse.analytics import customers, stores
from tillhouse.analytics.periods import compute_revenue_bridge
from tillhouse.analytics.products import assign_abc_classes, build_price_history
from tillhouse.marts import periods, quality
from tillhouse.marts.totals import rated_products


def make_rated_sales(ratings: dict[str, list[str]]) -> list[dict]:
    return [
        make_sale(product_name=name, product_rating=rating)
        for name, product_ratings in ratings.items()
        for rating in product_ratings
    ]


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ({2020: 8, 2021: 99, 2023: 6}, (2020, 2023, 8, 6, -25.0)),
        ({2020: 0, 2021: 5}, (2020, 2021, 0, 5, None)),
        ({2020: 5}, (2020, 2020, 5, 5, 0.0)),
    ],
)
def test_compares_first_and_last_year_revenue(sales_of, revenues, expected):
    rows = [
        make_sale(sale_date=f"6/1/{year}", sale_total_price=x)
        for year, x in revenues.items()
    ]
    comparison_df = periods.first_against_last_year(
        periods.rollup_sales(sales_of(*rows))
    )
    assert collect_sorted_rows(comparison_df) == [expected]


def test_equal_mean_ratings_tie_despite_floating_point_error(sales_of):
    ratings = {"a": ["1.1", "2.2", "3.3"], "b": ["2.2"], "c": ["2.1", "2.3"]}
    rollup_df = rated_products(sales_of(*make_rated_sales(ratings)))
    kinds = [row.extreme_kind for row in quality.rating_extremes(rollup_df).collect()]
    assert kinds == ["highest_avg_rating"] * 3
    assert collect_sorted_rows(quality.rating_volume_correlation(rollup_df)) == [
        (None,)
    ]


def test_mean_ratings_are_compared_beyond_double_precision(frame):
    totals = [
        ("a", 3 * 10**15 + 1, 10**15),
        ("b", 3 * 10**15 + 4, 10**15 + 1),
        ("c", 1, 1),
    ]
    rollup_df = frame(
        [
            (name, "", Decimal(total), order_count)
            for name, total, order_count in totals
        ],
        "product_name string, product_category string,"
        " rating_total decimal(20,2), order_count bigint",
    )
    extremes_df = quality.rating_extremes(rollup_df).select(
        "product_name", "extreme_kind"
    )
    assert collect_sorted_rows(extremes_df) == [
        ("a", "highest_avg_rating"),
        ("c", "lowest_avg_rating"),
    ]


def test_product_exactly_at_mean_is_classified_as_high(sales_of):
    ratings = {"a": ["1", "1", "1"], "b": ["1", "1", "2"], "c": ["1", "2", "2"]}
    quadrants_df = quality.quadrants(
        rated_products(sales_of(*make_rated_sales(ratings)))
    )
    assert collect_sorted_rows(
        quadrants_df.select("product_name", "rating_popularity_bucket")
    ) == [
        ("a", "low_rating_high_volume"),
        ("b", "high_rating_high_volume"),
        ("c", "high_rating_high_volume"),
    ]


def test_reverting_to_earlier_price_creates_new_version(sales_of):
    prices = [(1, 5), (2, 5), (2, 9), (4, 7), (9, 5)]
    rows = [
        make_sale(sale_date=f"1/{day}/2022", product_price=price)
        for day, price in prices
    ]
    assert collect_sorted_rows(
        build_price_history(sales_of(*rows)).drop("product_name")
    ) == [
        (1, 5, date(2022, 1, 1), date(2022, 1, 4), 3),
        (2, 7, date(2022, 1, 4), date(2022, 1, 9), 1),
        (3, 5, date(2022, 1, 9), None, 1),
    ]


def test_abc_classes_change_exactly_at_thresholds(sales_of):
    revenues = {"a": 80, "b": 15, "c": 6, "d": -1}
    sales_df = sales_of(
        *(
            make_sale(product_name=name, sale_total_price=x)
            for name, x in revenues.items()
        )
    )
    classes_df = assign_abc_classes(sales_df).select(
        "revenue_rank", "abc_class", "cumulative_share"
    )
    assert collect_sorted_rows(classes_df) == [
        (1, "A", 0.8),
        (2, "B", 0.95),
        (3, "C", 1.01),
        (4, "C", 1.0),
    ]


def test_rolling_revenue_spans_28_days_across_year_boundary(sales_of):
    daily_revenue = {"12/10/2021": 1, "1/6/2022": 10, "1/7/2022": 100}
    sales_df = sales_of(
        *(
            make_sale(sale_date=day, sale_total_price=x)
            for day, x in daily_revenue.items()
        )
    )
    rolling_df = stores.compute_rolling_revenue(sales_df).orderBy("sale_date")
    assert rolling_df.select("revenue_28d", "revenue_ytd").collect() == [
        (1, 1),
        (11, 10),
        (110, 110),
    ]


def test_revenue_bridge_components_sum_to_total_change(sales_of):
    line_items = [
        ("kept", 2021, 3, 10),
        ("kept", 2022, 4, 16),
        ("old", 2021, 1, 5),
        ("new", 2022, 1, 7),
    ]
    rows = [
        make_sale(
            product_name=name,
            sale_date=f"6/1/{year}",
            sale_quantity=units,
            sale_total_price=revenue,
        )
        for name, year, units, revenue in line_items
    ]
    bridge_df = compute_revenue_bridge(sales_of(*rows)).drop("product_category")
    assert collect_sorted_rows(bridge_df) == [
        (2022, 15, Decimal("3.33"), Decimal("2.67"), 7, -5, 23)
    ]


def test_identity_resolution_is_transitive_and_ignores_blank_values(sales_of):
    customer_details = [
        ("A@x", "Al", ""),
        ("a@x ", "Bo", " 1"),
        ("c@x", "Bo", "1"),
        ("d@x", "Al", ""),
        (" ", "Bo", "1"),
    ]
    rows = [
        make_sale(
            customer_email=email,
            customer_first_name=name,
            customer_postal_code=postal_code,
        )
        for email, name, postal_code in customer_details
    ]
    assert_same_rows(
        customers.resolve_identities(sales_of(*rows)).collect(),
        [("A@x", "A@x", 3), ("a@x ", "A@x", 3), ("c@x", "A@x", 3), ("d@x", "d@x", 1)],
    )

"""Tests for the staging, dimension and fact tables, using small hand-verifiable inputs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import make_sale, make_typed_sale
from tillhouse.marts.queries import time_yearly
from tillhouse.warehouse import queries


def test_staging_converts_only_the_all_string_source(spark, make_data):
    text_sale = make_sale(
        id="9" * 30, sale_quantity="2.5", product_price="-1.005", store_state=" "
    )
    data_dir = make_data(
        shop_typed=[make_typed_sale(store_state=" ")], shop_text=[text_sale]
    )
    staged = queries.stg_raw_union(spark, data_dir)
    assert_same_rows(
        staged.select("id", "sale_quantity", "product_price", "store_state").collect(),
        [(1, 1, 10, " "), (10**30 - 1, 3, Decimal("-1.01"), None)],
    )


@pytest.mark.parametrize(
    ("query", "values", "problem"),
    [
        (queries.stg_raw_union, {"product_weight": ""}, "product_weight is malformed"),
        (queries.stg_raw_union, {"sale_date": "2021-05-14"}, "sale_date is malformed"),
        (
            queries.stg_raw_union,
            {"customer_email": None},
            "customer_email must not be null",
        ),
        (
            queries.dim_customers,
            {"customer_age": 2**31},
            "customer_age .* does not fit int",
        ),
        (
            queries.fact_sales,
            {"sale_total_price": 10**16},
            "sale_total_price .* does not fit",
        ),
    ],
)
def test_invalid_value_raises_error_with_column_name(
    spark, make_data, query, values, problem
):
    with pytest.raises(Exception, match=problem):
        query(spark, make_data(shop_text=[make_sale(), make_sale(**values)]))


def test_report_ignores_invalid_value_in_unused_column(spark, make_data):
    data_dir = make_data(shop_text=[make_sale(customer_age="n/a")])
    assert collect_sorted_rows(time_yearly(spark, data_dir)) == [(2022, 10, 1, 10)]


def test_product_dimension_uses_minimum_of_each_attribute(spark, make_data):
    rows = [
        make_sale(
            product_name="b",
            product_category="Toys",
            product_price="9",
            supplier_name="Zed",
        ),
        make_sale(
            product_name="b",
            product_category="",
            product_price="10",
            supplier_name="Moss",
        ),
        make_sale(
            product_name="",
            product_category="Food",
            product_price="3",
            supplier_name="Zed",
        ),
    ]
    products = queries.dim_products(spark, make_data(shop_text=rows)).drop(
        "product_brand"
    )
    assert collect_sorted_rows(products) == [(1, "", "Food", 3, 2), (2, "b", "", 9, 1)]


def test_fact_keeps_duplicates_and_assigns_ids_in_date_order(spark, make_data):
    later_sale = {"sale_date": "1/2/2022", "customer_email": "a"}
    earlier_sale = {
        "sale_date": "12/31/2021",
        "customer_email": "b",
        "sale_total_price": "-5",
    }
    data_dir = make_data(
        shop_typed=[make_typed_sale(**later_sale)],
        shop_text=[make_sale(**later_sale), make_sale(**earlier_sale)],
    )
    assert collect_sorted_rows(queries.fact_sales(spark, data_dir)) == [
        (1, date(2021, 12, 31), 2, 1, 1, 1, 1, -5),
        (2, date(2022, 1, 2), 1, 1, 1, 1, 1, 10),
        (3, date(2022, 1, 2), 1, 1, 1, 1, 1, 10),
    ]

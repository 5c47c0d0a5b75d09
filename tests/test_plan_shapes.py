"""Tests for physical plan properties that results and timings on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest

from tillhouse.catalog import QUERIES
from tillhouse.operators import dependencies
from tillhouse.sources.sales import read_sales
from tillhouse.warehouse.fact import (
    SALE_SORT_COLUMNS,
    compute_id_lookups,
    with_dimension_ids,
    write_fact,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("time_year_compare", {"sale_date", "sale_total_price"}),
        ("quality_corr", {"product_name", "product_rating", "sale_quantity"}),
        (
            "time_period_compare",
            {"product_name", "product_category", "sale_date", "sale_total_price"},
        ),
    ],
)
def test_each_source_is_scanned_once_with_column_pruning(
    spark, odd_dir, plan_of, name, columns
):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, odd_dir))
    )
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [columns, columns]


@pytest.mark.parametrize(
    ("name", "step"),
    [("store_top_products", "10, Partial")],
)
def test_top_n_applies_partial_limit_before_shuffle(
    spark, odd_dir, plan_of, name, step
):
    assert step in plan_of(QUERIES[name](spark, odd_dir))


def test_large_dimensions_use_shuffle_joins_and_drop_resolved_natural_keys(
    spark, odd_dir, as_if_large, plan_of
):
    sales_df = read_sales(spark, odd_dir)
    lookups = compute_id_lookups(sales_df)
    plan = plan_of(with_dimension_ids(sales_df, lookups).select(*SALE_SORT_COLUMNS))

    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert broadcasts and all("_pieces" in columns for columns in broadcasts)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*sale_date.*)", plan)
    assert ["customer_email" in columns for columns in shuffles] == [
        True,
        False,
        False,
        False,
    ]


def test_fact_build_scans_sales_twice_without_broadcasts(
    spark, odd_dir, store, as_if_large
):
    sales_df = read_sales(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = sales_df.mapInArrow(count_rows, sales_df.schema)
    fact_df = write_fact(store, instrumented_df, compute_id_lookups(instrumented_df))
    assert rows_read.value == 2 * fact_df.count() == 2 * sales_df.count()


def test_dependency_scan_shuffles_encoded_values_and_scales_partitions_with_row_count(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(dependencies, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).selectExpr(
        "id", "id % 2 AS till", "repeat('x', id % 4) AS note"
    )
    result_df = dependencies.scan_functional_dependencies(df, ["id", "till"])

    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*, (\d+)\), REPARTITION"
    )
    shuffles = re.findall(exchange_pattern, plan_of(result_df))
    assert [num_partitions for _, num_partitions in shuffles] == ["20", "20"]
    shuffled_columns = {
        name for columns, _ in shuffles for name in re.findall(r"(\w+)#", columns)
    }
    assert shuffled_columns == {"key_no", "key_value", "_salt", "word_0"}
    assert sorted(map(tuple, result_df.collect())) == [
        ("id", "note", 10_000, 0, 0),
        ("id", "till", 10_000, 0, 0),
        ("till", "id", 2, 2, 9998),
        ("till", "note", 2, 2, 5000),
    ]

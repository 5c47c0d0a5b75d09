"""Tests that star schema inference recovers a known schema."""

from __future__ import annotations

import random
from datetime import date

from tests.comparison import assert_same_rows
from tillhouse.audits.queries import propose_star_schema
from tillhouse.audits.star_proposal import infer_star_schema
from tillhouse.sources.columns import NATURAL_KEYS, SALE_COLUMNS


def test_infers_known_snowflake_schema_despite_drift_and_nulls(frame):
    rng = random.Random(1)
    rows = []
    for loan_id in range(2000):
        book = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        genre = None if rng.random() < 0.03 else f"genre {book % 7}"
        day = date(2022, 1, rng.randint(1, 31))
        house = book % 6
        rows.append(
            (loan_id, day, rng.randrange(99), f"b{book}", genre, f"h{house}", house % 3)
        )
    loans_df = frame(
        rows,
        "id int, day date, fee int, book_code string, book_genre string, house_name string,"
        " house_floor int",
    )
    assert_same_rows(
        infer_star_schema(loans_df, "fact_loans")
        .drop("member_count", "strength")
        .collect(),
        [
            ("fact_loans", "id", "degenerate", None),
            ("fact_loans", "day", "date", None),
            ("fact_loans", "fee", "measure", None),
            ("fact_loans", "book_code", "link", "dim_book"),
            ("fact_loans", "house_name", "link", "dim_house"),
            ("dim_book", "book_code", "natural_key", None),
            ("dim_book", "book_genre", "attribute", None),
            ("dim_book", "house_name", "link", "dim_house"),
            ("dim_house", "house_name", "natural_key", None),
            ("dim_house", "house_floor", "attribute", None),
        ],
    )


def test_infers_warehouse_natural_and_foreign_keys_from_generated_sales(spark, data_at):
    proposal = propose_star_schema(spark, data_at("0.01")).collect()
    roles = {(row.table_name, row.column_name): row.role for row in proposal}
    assert {column for _, column in roles} == set(SALE_COLUMNS)
    assert {
        table_column for table_column, role in roles.items() if role == "natural_key"
    } == {
        *((f"dim_{dimension}", key) for dimension, key in NATURAL_KEYS.items()),
        ("dim_customer_pet", "customer_email"),
        ("dim_customer_pet", "customer_pet_name"),
    }
    assert (
        roles["dim_seller", "store_name"]
        == roles["dim_product", "supplier_name"]
        == "link"
    )
    assert (
        roles["dim_store", "store_city"]
        == roles["dim_product", "product_brand"]
        == "attribute"
    )
    assert roles["dim_customer_pet", "customer_pet_breed"] == "attribute"
    assert roles["fact_sales", "sale_total_price"] == "measure"
    assert roles["fact_sales", "sale_quantity"] == "measure"


def test_proposal_covers_every_column_for_edge_case_data(spark, odd_dir):
    proposal = propose_star_schema(spark, odd_dir).collect()
    assert {row.column_name for row in proposal} == set(SALE_COLUMNS)
    assert {row.refers_to for row in proposal} <= {
        None,
        *(row.table_name for row in proposal),
    }

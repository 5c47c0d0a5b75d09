"""Tests for incremental loads with replayed, overlapping and interrupted deliveries."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparison import collect_sorted_rows
from tests.failures import SimulatedFailure, FailingStore, list_data_files
from tests.samples import make_message, make_sale
from tillhouse.incremental.fact import append_sales, with_delivered_sales
from tillhouse.incremental.intake import FEED_QUARANTINE, FEED_STAGING, ingest_delivery
from tillhouse.incremental.members import upsert_customers
from tillhouse.incremental.trend import MONTHLY_TREND, refresh_trend, write_trend
from tillhouse.warehouse.dimensions import CUSTOMERS, DIMENSIONS, PETS, PRODUCTS
from tillhouse.warehouse.fact import FACT
from tillhouse.warehouse.star import write_star


def test_ingest_deduplicates_messages_within_and_across_deliveries(store, delivery_of):
    valid = make_message(1, sale_quantity="2.5")
    invalid = make_message(2, id="7a", sale_total_price="1" * 17)
    outcomes_df = ingest_delivery(store, delivery_of(valid, invalid, valid))
    assert collect_sorted_rows(outcomes_df) == [
        (1, 2, "loaded", 0, None, None),
        (2, 1, "quarantined", 2, "id", "malformed"),
    ]

    ingest_delivery(
        store, delivery_of(valid, invalid, make_message(3, store_state=None))
    )
    staged_df = store.read(FEED_STAGING).select("message_id", "sale_quantity")
    assert collect_sorted_rows(staged_df) == [(1, 3), (3, 1)]
    quarantined_df = store.read(FEED_QUARANTINE).select(
        "message_id", "id", "first_fault"
    )
    assert collect_sorted_rows(quarantined_df) == [(2, "7a", "malformed")]


def test_customer_upsert_uses_latest_valid_message_and_preserves_ids(
    store, sales_of, delivery_of
):
    CUSTOMERS.write(
        store, sales_of(make_sale(customer_email="m"), make_sale(customer_email="n"))
    )
    delivery_df = delivery_of(
        make_message(9, "2024-01-01 08:00", customer_email="n", customer_age=30),
        make_message(5, "2024-01-02 08:00", customer_email="n", customer_age=31),
        make_message(6, "2024-01-02 08:00", customer_email="n", customer_age=32),
        make_message(
            7, "2024-01-03 08:00", customer_email="n", customer_age=33, id="invalid"
        ),
        make_message(1, customer_email="z"),
        make_message(2, customer_email="a"),
    )
    upserted_df = upsert_customers(store, delivery_df).select("customer_id", "action")
    assert collect_sorted_rows(upserted_df) == [
        (2, "updated"),
        (3, "inserted"),
        (4, "inserted"),
    ]

    upsert_customers(store, delivery_df)
    upsert_customers(store, delivery_df.filter("message_id IN (5, 9)"))
    stored_df = store.read(CUSTOMERS.table).select(
        "customer_id", "customer_email", "customer_age"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, "m", 1),
        (2, "n", 32),
        (3, "a", 1),
        (4, "z", 1),
    ]


def test_upsert_rewrites_only_affected_partitions(
    store, sales_of, delivery_of, monkeypatch
):
    monkeypatch.setitem(CUSTOMERS.table.partitions, "id_block", "customer_id div 2")
    CUSTOMERS.write(
        store, sales_of(*(make_sale(customer_email=email) for email in "abcde"))
    )
    files_before = list_data_files(store, CUSTOMERS.table)

    messages = [
        make_message(1, customer_email="b"),
        make_message(2, customer_email="new"),
    ]
    upsert_customers(store, delivery_of(*messages))
    unchanged_files = files_before & list_data_files(store, CUSTOMERS.table)
    assert {path.split("/")[0] for path in unchanged_files} == {
        "id_block=0",
        "id_block=2",
    }
    assert collect_sorted_rows(CUSTOMERS.stored_ids(store)) == list(
        zip([*"abcde", "new"], range(1, 7))
    )


def test_append_preserves_existing_files_and_recovers_from_failure(
    store, sales_of, delivery_of
):
    write_star(
        store, sales_of(make_sale(customer_email="m"), make_sale(customer_email="m"))
    )
    tables = [FACT, *(dimension.table for dimension in DIMENSIONS)]
    files_before = {table: list_data_files(store, table) for table in tables}
    messages = [
        make_message(20, customer_email="m", customer_pet_name="Rex"),
        make_message(10, customer_email="a", product_name="New", supplier_name="Acme"),
        make_message(15, customer_email="left out", sale_date=None),
    ]
    with pytest.raises(SimulatedFailure):
        append_sales(FailingStore(store, FACT.name), delivery_of(*messages))
    append_sales(store, delivery_of(*messages))

    appended_df = append_sales(
        store, delivery_of(*messages, make_message(5, customer_email="a"))
    )
    assert sorted(
        appended_df.select("message_id", "sale_id", "customer_id").collect()
    ) == [
        (5, 5, 2),
        (10, 3, 2),
        (20, 4, 1),
    ]
    assert store.read(FACT).count() == 5
    assert all(
        files <= list_data_files(store, table) for table, files in files_before.items()
    )
    products_df = store.read(PRODUCTS.table).select("product_id", "supplier_id")
    assert collect_sorted_rows(products_df) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        store.read(PETS.table).select("pet_id", "customer_id", "pet_name")
    ) == [
        (1, 1, "customer_pet_name"),
        (2, 1, "Rex"),
        (3, 2, "customer_pet_name"),
    ]


@pytest.mark.parametrize("stop_at", ["monthly_trend_messages", "monthly_trend"])
def test_late_arriving_sales_update_only_affected_months(
    store, sales_of, delivery_of, stop_at
):
    write_trend(
        store,
        sales_of(make_sale(sale_date="1/5/2023"), make_sale(sale_date="2/5/2023")),
    )
    january_files = {
        path for path in list_data_files(store, MONTHLY_TREND) if "cal_month=1/" in path
    }
    late_message = make_message(1, sale_date="2/9/2023", sale_total_price="0.01")
    delivery_df = delivery_of(
        late_message, late_message, make_message(2, sale_date="3/1/2024")
    )

    with pytest.raises(SimulatedFailure):
        refresh_trend(FailingStore(store, stop_at), delivery_df)
    assert collect_sorted_rows(refresh_trend(store, delivery_df)) == [
        (2023, 1, 10, 1, 10, 0),
        (2023, 2, Decimal("10.01"), 2, Decimal("5.01"), 1),
        (2024, 3, 10, 1, 10, 1),
    ]
    files_after = list_data_files(store, MONTHLY_TREND)
    refresh_trend(store, delivery_df)
    assert january_files < files_after == list_data_files(store, MONTHLY_TREND)


def test_delivered_sales_are_included_after_append_until_next_rebuild(
    store, sales_of, delivery_of
):
    sales_df = sales_of(make_sale())
    delivery_df = delivery_of(make_message(1, product_reviews=7))
    write_star(store, sales_df)
    ingest_delivery(store, delivery_df.union(delivery_of(make_message(2))))
    append_sales(store, delivery_df)
    assert collect_sorted_rows(
        with_delivered_sales(store, sales_df).select("product_reviews")
    ) == [(1,), (7,)]
    write_star(store, sales_df)
    assert with_delivered_sales(store, sales_df).count() == 1

"""Failure recovery and idempotency tests for jobs that rewrite stored tables."""

from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.failures import SimulatedFailure, FailingStore, list_data_files
from tests.samples import HEADER, make_csv_sale, make_message, make_sale, write_files
from tillhouse import cli
from tillhouse.incremental.merge import (
    MERGED_CUSTOMERS,
    merge_customers,
    summarize_customers,
)
from tillhouse.incremental.refresh import refresh
from tillhouse.incremental.retraction import RESENT_FILES
from tillhouse.plans.rebuild import build_warehouse, get_warehouse_run_id
from tillhouse.sources.sales import read_sources
from tillhouse.streaming.feed import PARKED_SALES
from tillhouse.streaming.release import reprocess_parked_sales, read_fact_with_release
from tillhouse.warehouse.dimensions import CUSTOMERS, PETS, SELLERS
from tillhouse.warehouse.fact import FACT, load_id_lookups, with_dimension_ids
from tillhouse.warehouse.star import write_dimensions


def test_merge_recovers_without_data_loss_and_rerun_skips_fact_rewrite(
    spark, store, make_data
):
    sales = [make_sale(customer_email=email) for email in ("A@x", "a@x", "a@x", " ")]
    build_warehouse(store, read_sources(spark, make_data(shop_text=sales)), "nightly")
    with pytest.raises(SimulatedFailure):
        merge_customers(FailingStore(store, FACT.name))
    merge_customers(store)
    files_before_rerun = list_data_files(store, FACT)
    merge_customers(store)

    assert (
        list_data_files(store, FACT) == files_before_rerun
        and get_warehouse_run_id(store) == "nightly"
    )
    assert collect_sorted_rows(store.read(MERGED_CUSTOMERS)) == [(3, "a@x", 2)]
    assert collect_sorted_rows(summarize_customers(store).drop("customer_country")) == [
        (1, " ", 1, 1, 10, 1, 10),
        (2, "A@x", 2, 1, 30, 3, 10),
    ]


def test_refresh_does_not_reuse_sale_ids_after_retraction(
    spark, store, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    first_records = [HEADER, make_csv_sale()]
    later_records = [HEADER, make_csv_sale(sale_date="1/1/2023")]
    typed_dir = write_files(
        tmp_path / "typed", {"a.csv": first_records, "b.csv": first_records}
    )
    text_dir = write_files(tmp_path / "text", {"c.csv": later_records})
    cli.main(["rebuild", store.root, "--csv", typed_dir, text_dir])
    for _ in range(2):
        cli.main(["retract", store.root, typed_dir, text_dir])
    cli.main(
        [
            "refresh",
            store.root,
            f"{make_data(shop_feed=[make_message(1)])}/shop_feed.parquet",
        ]
    )

    assert collect_sorted_rows(store.read(RESENT_FILES)) == [
        ("typed", "b.csv", "a.csv", 1)
    ]
    assert collect_sorted_rows(store.read(FACT).select("sale_id")) == [(1,), (3,), (4,)]


@pytest.mark.parametrize("stop_at", ["fact_sales", "parked_sales"])
def test_reprocessing_recovers_without_data_loss_or_duplicates(
    store, sales_of, stop_at
):
    write_dimensions(store, sales_of(make_sale(store_name="a")))
    sales_df = sales_of(
        *[make_sale(id=i, store_name=name) for i, name in enumerate("aabb")]
    )
    parked_df = with_dimension_ids(sales_df, load_id_lookups(store))
    PARKED_SALES.write(store, parked_df.withColumnRenamed("id", "message_id"), 0)
    with pytest.raises(SimulatedFailure):
        reprocess_parked_sales(FailingStore(store, stop_at), 1)
    reprocess_parked_sales(store, 1)

    assert collect_sorted_rows(
        read_fact_with_release(store).select("message_id", "release_round")
    ) == [(0, 1), (1, 1)]
    assert collect_sorted_rows(PARKED_SALES.read(store).select("message_id")) == [
        (2,),
        (3,),
    ]


def test_refresh_scans_input_once_and_keeps_minimum_attribute_values(
    spark, store, make_data, delivery_of
):
    existing_sale = make_sale(
        store_name="m",
        customer_age=30,
        customer_postal_code="",
        customer_pet_type="dog",
    )
    build_warehouse(store, read_sources(spark, make_data(shop_text=[existing_sale])))
    incoming_df = delivery_of(
        make_message(1, store_name="a", customer_age=31, customer_postal_code="7"),
        make_message(2, store_name="z", customer_age=40, customer_pet_type="cat"),
        make_message(3, store_name="", customer_age="old"),
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    refresh(store, incoming_df.mapInArrow(count_rows, incoming_df.schema))

    assert rows_read.value == 3
    customers_df = store.read(CUSTOMERS.table)
    assert collect_sorted_rows(
        customers_df.select("customer_age", "customer_postal_code")
    ) == [(30, "7")]
    assert collect_sorted_rows(
        store.read(PETS.table).select("pet_type", "customer_id")
    ) == [("cat", 1)]
    assert collect_sorted_rows(
        store.read(SELLERS.table).select("seller_id", "store_id")
    ) == [(1, 2)]

"""Streaming tests for recovery from mid-write failures, duplicate messages and late data."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import collect_sorted_rows
from tests.failures import FailingStore
from tests.samples import (
    HEADER,
    make_csv_sale,
    make_message,
    make_sale,
    write_files,
    write_table,
)
from tillhouse.session import session_settings
from tillhouse.streaming import csv_folder, feed
from tillhouse.streaming.runner import StreamOptions, await_all
from tillhouse.streaming.sinks import UpsertSink, live_table
from tillhouse.warehouse.fact import FACT_DIMENSIONS
from tillhouse.warehouse.star import write_dimensions

OPTIONS = StreamOptions(files_per_batch=1, state_partitions=2)

BALL_MESSAGE = make_message(
    1, "2024-03-01 10:00", product_name="Ball", sale_quantity=5, sale_date="3/1/2024"
)
CAGE_MESSAGE = make_message(
    2, "2024-03-01 10:59", product_name="Cage", sale_quantity=3, customer_email="new"
)
INVALID_MESSAGE = make_message(
    3, "2024-03-01 10:30", product_name="Ball", sale_quantity="five"
)
# Late-arriving message: sent weeks before the others, but delivered after them.
BALL_RETURN_MESSAGE = make_message(
    4, "2024-01-10 08:00", product_name="Ball", sale_quantity=-4, sale_total_price=-8
)


@pytest.fixture
def replay(store, tmp_path):
    """Run a stream that fails while writing ``table``, then restart it with a second input file."""

    def run(start_stream, table):
        input_dir = tmp_path / f"inbox of {table.name}"
        input_dir.mkdir()
        write_table(
            input_dir / "first.parquet",
            "shop_feed",
            [BALL_MESSAGE, CAGE_MESSAGE, INVALID_MESSAGE, BALL_MESSAGE],
        )
        with pytest.raises(StreamingQueryException):
            await_all(
                [start_stream(FailingStore(store, table.name), str(input_dir), OPTIONS)]
            )

        write_table(
            input_dir / "second.parquet",
            "shop_feed",
            [BALL_RETURN_MESSAGE, INVALID_MESSAGE, CAGE_MESSAGE],
        )
        os.utime(input_dir / "second.parquet", (10**9, 10**9))
        await_all([start_stream(store, str(input_dir), OPTIONS)])

    return run


def test_staging_and_quarantine_write_each_message_exactly_once(store, replay):
    replay(feed.start_staging, feed.STAGING.table)
    staged = feed.STAGING.read(store).select("message_id", "sale_quantity")
    assert collect_sorted_rows(staged) == [(1, 5), (2, 3), (4, -4)]

    replay(feed.start_quarantine, feed.QUARANTINE.table)
    quarantined = feed.QUARANTINE.read(store).select(
        "message_id", "sale_quantity", "first_fault"
    )
    assert collect_sorted_rows(quarantined) == [(3, "five", "malformed")]


def test_unmatched_sales_are_stored_with_natural_keys(store, sales_of, replay):
    known_sales = sales_of(
        make_sale(product_name="Ball"), make_sale(product_name="Cage")
    )
    write_dimensions(store, known_sales, FACT_DIMENSIONS)
    replay(feed.start_fact_lookup, feed.PARKED_SALES.table)

    matched = feed.MATCHED_SALES.read(store).select("message_id", "product_id")
    assert collect_sorted_rows(matched) == [(1, 1), (4, 1)]
    unmatched = feed.PARKED_SALES.read(store).select(
        "product_id", "customer_id", "customer_email"
    )
    assert collect_sorted_rows(unmatched) == [(2, None, "new")]


@pytest.mark.parametrize("threshold", ["-1", "1KB"])
def test_fact_lookup_resolves_surrogate_keys_in_large_dimensions(
    store, sales_of, replay, threshold
):
    names = ["Ball", *(f"Toy {number}" for number in range(100))]
    write_dimensions(
        store,
        sales_of(*(make_sale(product_name=name) for name in names)),
        FACT_DIMENSIONS,
    )
    with session_settings(
        store.spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        replay(feed.start_fact_lookup, feed.MATCHED_SALES.table)
    sales = feed.read_fact_lookup_output(store).select(
        "message_id", "product_id", "parked"
    )
    assert collect_sorted_rows(sales) == [(1, 1, False), (2, None, True), (4, 1, False)]


def test_late_message_does_not_overwrite_newer_product(store, replay):
    replay(feed.start_products, feed.PRODUCTS.table)
    products = feed.PRODUCTS.read(store).select("product_name", "message_id")
    assert collect_sorted_rows(products) == [("Ball", 1), ("Cage", 2)]


def test_late_sales_update_past_months(store, replay):
    replay(feed.start_monthly_trend, feed.MONTHLY_TREND.table)
    assert collect_sorted_rows(feed.MONTHLY_TREND.read(store)) == [
        (2022, 1, 2, 2, 1),
        (2024, 3, 10, 1, 10),
    ]


def test_returns_lower_product_rank(store, replay):
    replay(feed.start_top_products, feed.BEST_SELLERS.table)
    assert collect_sorted_rows(feed.BEST_SELLERS.read(store)) == [
        (1, "Cage", 3, 10),
        (2, "Ball", 1, 2),
    ]


@pytest.mark.parametrize("snapshot_every", [100, 1])
def test_customer_order_totals_count_each_message_once(
    store, replay, monkeypatch, snapshot_every
):
    sink = replace(feed.CUSTOMER_CHECKS, snapshot_every=snapshot_every)
    monkeypatch.setattr(feed, "CUSTOMER_CHECKS", sink)
    replay(feed.start_customer_checks, feed.CUSTOMER_CHECKS.table)
    assert collect_sorted_rows(feed.CUSTOMER_CHECKS.read(store)) == [
        ("customer_email", 2, 2, 1, date(2024, 3, 1)),
        ("new", 10, 1, 10, date(2022, 1, 15)),
    ]


def test_monitor_counts_deliveries_and_distinct_messages(store, replay):
    replay(feed.start_monitor, feed.FEED_MONITOR.table)
    assert collect_sorted_rows(feed.FEED_MONITOR.read(store)) == [
        (datetime(2024, 1, 10, 8), 1, 1, 0, 1),
        (datetime(2024, 3, 1, 10), 6, 3, 1, 1),
    ]


def test_each_csv_file_is_loaded_once_using_its_own_header(store, tmp_path):
    content = [HEADER, make_csv_sale(id=1), make_csv_sale(id=2)]
    input_dir = write_files(tmp_path / "inbox", {"till [1] {a} 5%.csv": content})
    with pytest.raises(StreamingQueryException):
        await_all(
            [csv_folder.start_text_load(FailingStore(store, "source_text"), input_dir)]
        )

    new_files = {
        "again [2].csv": content,
        "short.csv": ["till,id", "9,3"],
        "ragged.csv": ["id", "4,5"],
    }
    write_files(tmp_path / "inbox", new_files)
    await_all([csv_folder.start_text_load(store, input_dir)])
    assert collect_sorted_rows(
        csv_folder.TEXT_ROWS.read(store).select("file_name", "id")
    ) == [
        ("again [2].csv", "1"),
        ("again [2].csv", "2"),
        ("short.csv", "3"),
        ("till [1] {a} 5%.csv", "1"),
        ("till [1] {a} 5%.csv", "2"),
    ]
    rejected = csv_folder.TEXT_FILES.read(store).filter("refusal IS NOT NULL")
    assert collect_sorted_rows(rejected.select("file_name")) == [("ragged.csv",)]


def test_upserts_are_idempotent_across_snapshots(store, frame):
    sink = UpsertSink(
        live_table("stock", {"item": "string", "units": "int"}), ("item",), 2
    )
    assert collect_sorted_rows(sink.read(store)) == []

    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 9, "b": 1}, {"a": 2}, {"c": 3}, {"b": 0}, {}, {}]
    ):
        for _ in range(2):
            sink.write(
                store, frame(changes.items(), "item string, units int"), batch_id
            )
        expected |= changes
        assert collect_sorted_rows(sink.read(store)) == sorted(expected.items())


def test_monitor_counts_files_with_bracketed_names_once(store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_table(input_dir / "a [1].parquet", "shop_feed", [BALL_MESSAGE, BALL_MESSAGE])
    write_table(input_dir / "b [2].parquet", "shop_feed", [BALL_MESSAGE])
    await_all(
        [feed.start_monitor(store, str(input_dir), replace(OPTIONS, files_per_batch=2))]
    )
    assert collect_sorted_rows(
        feed.FEED_MONITOR.read(store).select("deliveries", "messages")
    ) == [(3, 1)]


def test_product_reenters_top_n_with_incremental_writes(store, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "TOP_PRODUCTS", 1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batches = [
        [BALL_MESSAGE, CAGE_MESSAGE],
        [BALL_RETURN_MESSAGE],
        [make_message(5, product_name="Ball", sale_quantity=2)],
    ]
    for batch_id, (batch, expected_top) in enumerate(
        zip(batches, ["Ball", "Cage", "Ball"])
    ):
        write_table(input_dir / f"{batch_id}.parquet", "shop_feed", batch)
        await_all([feed.start_top_products(store, str(input_dir), OPTIONS)])
        assert collect_sorted_rows(
            feed.BEST_SELLERS.read(store).select("product_name")
        ) == [(expected_top,)]
        assert feed.PRODUCT_TOTALS.read_batch(store, batch_id).count() == len(batch)

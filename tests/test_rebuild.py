"""Tests for full rebuilds: idempotency, failure recovery and output reconciliation."""

from __future__ import annotations

import shutil

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.failures import SimulatedFailure, FailingStore, list_data_files
from tests.samples import make_sale
from tillhouse.audits.reconciliation import reconcile
from tillhouse.plain_sql import statement
from tillhouse.plans import rebuild
from tillhouse.plans.summaries import (
    REBUILT_TABLES,
    sale_ids_by_month,
    warehouse_summary,
)
from tillhouse.sources.sales import read_sales, read_sources
from tillhouse.store import Store
from tillhouse.warehouse.dimensions import STORES
from tillhouse.warehouse.fact import FACT

MART_NAMES = ("product", "customer", "time", "store", "supplier", "quality")


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Return a store rebuilt in one run from the edge-case tables. Tests must not modify it."""
    store = Store(spark, str(tmp_path_factory.mktemp("built")))
    rebuild.rebuild(store, read_sources(spark, odd_dir), run_id="monday")
    return store


@pytest.fixture
def copied(built, store):
    shutil.copytree(built.root, store.root)
    return store


def test_resumed_rebuild_skips_completed_tables_and_matches_uninterrupted_run(
    built, copied, odd_dir
):
    sources = read_sources(copied.spark, odd_dir)
    completed_files = {}
    for table_name in ("dim_products", "fact_sales", "rpt_sales_by_time"):
        with pytest.raises(SimulatedFailure):
            rebuild.rebuild(FailingStore(copied, table_name), sources, run_id="tuesday")
        for table in REBUILT_TABLES:
            if copied.finished_by(table) == "tuesday":
                completed_files.setdefault(table, list_data_files(copied, table))
        assert table_name not in [table.name for table in completed_files]

    rebuild.rebuild(copied, sources, run_id="tuesday")
    assert len(completed_files) == len(REBUILT_TABLES) - 1
    assert completed_files == {
        table: list_data_files(copied, table) for table in completed_files
    }
    for table in REBUILT_TABLES:
        assert_same_rows(copied.read(table).collect(), built.read(table).collect())


def test_sale_ids_are_contiguous_across_months(built):
    last_id = 0
    for month in sale_ids_by_month(built).orderBy("cal_year", "cal_month").collect():
        assert month.first_sale_id == last_id + 1
        assert month.last_sale_id == last_id + month.order_count
        last_id = month.last_sale_id
    assert last_id == built.read(FACT).count()


def test_failed_stage_aborts_rebuild_and_blocks_reports(copied, make_data):
    files_before = {
        table: list_data_files(copied, table) for table in REBUILT_TABLES[1:]
    }
    sources = read_sources(
        copied.spark, make_data(shop_text=[make_sale(sale_date="soon")])
    )
    with pytest.raises(Exception, match="sale_date is malformed"):
        rebuild.rebuild(copied, sources)
    with pytest.raises(rebuild.IncompleteWarehouseError):
        rebuild.build_reports(copied)
    assert files_before == {
        table: list_data_files(copied, table) for table in files_before
    }


def test_reports_reject_warehouse_with_mixed_run_ids(copied):
    copied.replace(FACT, copied.read(FACT).checkpoint())
    copied.mark_finished(FACT, "tuesday")
    with pytest.raises(rebuild.IncompleteWarehouseError):
        rebuild.build_reports(copied)


def test_rebuild_rejects_path_traversal_in_run_id(store, odd_dir):
    with pytest.raises(ValueError, match="run id"):
        rebuild.rebuild(
            store, read_sources(store.spark, odd_dir), run_id="../elsewhere"
        )


def test_missing_rows_are_reported_without_raising(built, copied, odd_dir):
    copied.replace(FACT, built.read(FACT).filter("sale_id > 1"))
    layers = reconcile(copied, read_sales(copied.spark, odd_dir)).collect()
    assert [layer.layer for layer in layers if not layer.ok] == ["fact_sales"]

    copied.replace(STORES.table, built.read(STORES.table).filter("store_id > 1"))
    orphans_df = (
        warehouse_summary(copied).filter("orphan_rows > 0").select("table_name")
    )
    assert collect_sorted_rows(orphans_df) == [("dim_sellers",), ("fact_sales",)]

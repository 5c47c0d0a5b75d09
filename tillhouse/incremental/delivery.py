"""End-to-end job that applies a feed delivery to an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.incremental.fact import append_sales
from tillhouse.incremental.intake import ingest_delivery
from tillhouse.incremental.members import upsert_customers
from tillhouse.incremental.trend import MONTHLY_TREND, refresh_trend, write_trend
from tillhouse.plans.rebuild import get_warehouse_run_id
from tillhouse.store import Store
from tillhouse.warehouse.staging import staged_sales


def apply_delivery(store: Store, delivery_df: DataFrame) -> DataFrame:
    """Stage or quarantine messages, upsert customers, append sales and refresh the monthly trend.

    The first delivery after a rebuild fully recomputes the trend. Returns each message's status.
    """
    run_id = get_warehouse_run_id(store)
    status_df = ingest_delivery(store, delivery_df)
    upsert_customers(store, delivery_df)
    append_sales(store, delivery_df)
    if store.finished_by(MONTHLY_TREND) != run_id:
        write_trend(store, staged_sales(store))
        store.mark_finished(MONTHLY_TREND, run_id)
    refresh_trend(store, delivery_df)
    return status_df

"""The staging table: the typed union of both sources, written once for all downstream steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.session import tuned_for_wide_rows
from tillhouse.sources.columns import MANDATORY_COLUMNS, SALE_COLUMNS, STAGING_COLUMNS
from tillhouse.sources.sales import Sources
from tillhouse.store import Store, Table

STAGING = Table("dwh", "stg_raw_union", STAGING_COLUMNS, required=MANDATORY_COLUMNS)


def write_staging(store: Store, sources: Sources) -> DataFrame:
    """Overwrite the staging table, failing on malformed values or missing required values."""
    with tuned_for_wide_rows(store.spark):
        return store.replace(STAGING, sources.staged())


def staged_sales(store: Store) -> DataFrame:
    """Read the staging table, cast to narrower types for faster computation."""
    return replace(STAGING, columns=SALE_COLUMNS, required=()).conform(
        store.read(STAGING)
    )

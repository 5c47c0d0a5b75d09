"""Build tables from the two sources in ``data_dir``, then apply that directory's feed to them.

Tables are written under ``target``, or to a new directory under ``spark.checkpoint.dir``. To apply
a delivery to existing tables, call the functions in the other modules directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import members, merge, trend
from tillhouse.incremental.fact import append_sales
from tillhouse.incremental.intake import ingest_delivery
from tillhouse.plans.rebuild import rebuild
from tillhouse.sources.feed import read_feed, parse_valid_messages
from tillhouse.sources.sales import read_sales, read_sources
from tillhouse.store import open_store
from tillhouse.warehouse.dimensions import CUSTOMERS
from tillhouse.warehouse.star import write_star


def feed_validate_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load valid messages, quarantine invalid ones, and return each message's status."""
    return ingest_delivery(open_store(spark, target), read_feed(spark, data_dir))


def upsert_dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's customers into the customer dimension and return the affected rows."""
    store = open_store(spark, target)
    CUSTOMERS.write(store, read_sales(spark, data_dir))
    return members.upsert_customers(store, read_feed(spark, data_dir))


def append_fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the feed's sales and any new dimension members, and return the new fact rows."""
    store = open_store(spark, target)
    write_star(store, read_sales(spark, data_dir))
    return append_sales(store, read_feed(spark, data_dir))


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed's sales into the monthly trend and return the full trend."""
    store = open_store(spark, target)
    trend.write_trend(store, read_sales(spark, data_dir))
    return trend.refresh_trend(store, read_feed(spark, data_dir))


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate customers and return the remaining customers with their metrics."""
    store = open_store(spark, target)
    rebuild(store, read_sources(spark, data_dir))
    merge.merge_customers(store)
    return merge.summarize_customers(store)


def surrogate_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old-to-new surrogate key mapping for a rebuild that includes the feed's sales."""
    added_sales = parse_valid_messages(read_feed(spark, data_dir))
    return members.build_id_mapping(read_sales(spark, data_dir), added_sales)

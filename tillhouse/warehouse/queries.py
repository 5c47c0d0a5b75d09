"""Build individual warehouse tables from the Parquet sources in ``data_dir``.

Each job overwrites its table under ``target``, then reads it back and returns it. If no target is
given, it writes to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.sales import read_sales, read_sources
from tillhouse.store import open_store
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.export import export_from_sales
from tillhouse.warehouse.fact import compute_id_lookups, write_fact
from tillhouse.warehouse.staging import write_staging


def stg_raw_union(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast both sources to a common schema and union them, keeping duplicates."""
    return write_staging(open_store(spark, target), read_sources(spark, data_dir))


def dim_suppliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the supplier dimension, with one row per supplier name."""
    return dimensions.SUPPLIERS.write(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def dim_stores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the store dimension, with one row per store name."""
    return dimensions.STORES.write(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension, with one row per customer email."""
    return dimensions.CUSTOMERS.write(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def dim_sellers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension, with one row per seller email.

    Each row references one of the stores where the seller made a sale.
    """
    return dimensions.SELLERS.write(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension, with one row per product name.

    Each row has a catalog price and references one of the product's suppliers.
    """
    return dimensions.PRODUCTS.write(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def dim_pets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the pet dimension, with one row per customer and pet name."""
    return dimensions.PETS.write(open_store(spark, target), read_sales(spark, data_dir))


def fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table, with four dimension ids and consecutive sale ids in date order."""
    sales = read_sales(spark, data_dir)
    return write_fact(open_store(spark, target), sales, compute_id_lookups(sales))


def sales_wide_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export every sale with its dimension attributes, partitioned by year and month."""
    return export_from_sales(open_store(spark, target), read_sales(spark, data_dir))

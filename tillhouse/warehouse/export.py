"""Export one row per sale with its dimension attributes, partitioned by year and month."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.members import aggregate_by_key
from tillhouse.scratch import materialize
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    SUPPLIERS,
    Dimension,
)
from tillhouse.warehouse.fact import (
    FACT,
    FACT_DIMENSIONS,
    FACT_INPUT_COLUMNS,
    MEASURE_COLUMN_MAPPING,
)

WIDE_SALES = Table(
    "exports",
    "sales_wide",
    {
        "sale_date": "date",
        "customer_email": "string",
        "customer_country": "string",
        "seller_email": "string",
        "product_name": "string",
        "product_category": "string",
        "product_price": MONEY_TYPE,
        "supplier_name": "string",
        "supplier_country": "string",
        "store_name": "string",
        "store_city": "string",
        "store_country": "string",
        "quantity": "int",
        "total_price": MONEY_TYPE,
    },
    partitions={"cal_year": "year(sale_date)", "cal_month": "month(sale_date)"},
)


def export_from_warehouse(store: Store) -> DataFrame:
    """Overwrite the export with the stored fact table joined to its dimensions."""

    def build_lookup(dimension: Dimension) -> Lookup:
        members = store.read(dimension.table)
        id_columns = [
            dimension.id_column,
            *(["supplier_id"] if dimension is PRODUCTS else []),
        ]
        return Lookup(
            members.select(*id_columns, *_get_export_columns(members.columns)),
            [dimension.id_column],
        )

    return _write_export(
        store, store.read(FACT).drop("sale_id"), FACT_DIMENSIONS, build_lookup
    )


def export_from_sales(store: Store, sales: DataFrame) -> DataFrame:
    """Overwrite the export directly from ``sales``, skipping surrogate keys as it has none."""

    def build_lookup(dimension: Dimension) -> Lookup:
        members = aggregate_by_key(
            sales, dimension.key, _get_export_columns(dimension.attributes)
        )
        return Lookup(materialize(members), dimension.key)

    df = sales.select(*FACT_INPUT_COLUMNS).withColumnsRenamed(MEASURE_COLUMN_MAPPING)
    return _write_export(store, df, (CUSTOMERS, STORES, PRODUCTS), build_lookup)


def _get_export_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in WIDE_SALES.columns]


def _write_export(
    store: Store,
    sales: DataFrame,
    dimensions: Sequence[Dimension],
    build_lookup: Callable[[Dimension], Lookup],
) -> DataFrame:
    supplier_lookup, *lookups = map_concurrently(
        store.spark, build_lookup, (SUPPLIERS, *dimensions)
    )
    df = sales
    for dimension, lookup in zip(dimensions, lookups):
        if dimension is PRODUCTS:
            # Suppliers are joined once per product, not once per sale.
            lookup = Lookup(materialize(supplier_lookup.join(lookup.table)), lookup.on)
        df = lookup.join(df, keys_from=sales)
    # Rebalance by month to avoid small files and split oversized months across several files.
    by_month = df.withColumn("month", F.trunc("sale_date", "month")).hint(
        "rebalance", "month"
    )
    return store.replace(WIDE_SALES, by_month)

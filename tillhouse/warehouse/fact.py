"""The sales fact table: one row per source row, with surrogate keys in place of natural keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.scratch import materialize
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    STORES,
    Dimension,
)

FACT = Table(
    "dwh",
    "fact_sales",
    {
        "sale_id": "bigint",
        "sale_date": "date",
        "customer_id": "bigint",
        "seller_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "total_price": MONEY_TYPE,
    },
)

FACT_DIMENSIONS = (CUSTOMERS, SELLERS, PRODUCTS, STORES)
# Sales columns required to build a fact row.
FACT_INPUT_COLUMNS = (
    "sale_date",
    *(dimension.key[0] for dimension in FACT_DIMENSIONS),
    "sale_quantity",
    "sale_total_price",
)
MEASURE_COLUMN_MAPPING = {
    "sale_quantity": "quantity",
    "sale_total_price": "total_price",
}
# Sort by every fact column so that only identical rows tie and sale ids are deterministic.
SALE_SORT_COLUMNS = (
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "total_price",
    "seller_id",
    "quantity",
)


def build_id_lookups(
    spark: SparkSession, get_ids: Callable[[Dimension], DataFrame]
) -> list[Lookup]:
    """Build a lookup from natural key to surrogate key for each of the four fact dimensions."""
    return map_concurrently(
        spark,
        lambda dimension: Lookup(get_ids(dimension), dimension.key),
        FACT_DIMENSIONS,
    )


def compute_id_lookups(sales: DataFrame) -> list[Lookup]:
    """Compute the surrogate key lookups that a rebuild from ``sales`` would produce.

    A single pass over ``sales`` yields all ids and hot keys.
    """
    keys = [dimension.key[0] for dimension in FACT_DIMENSIONS]
    counts = materialize(
        sales.unpivot([], keys, "name", "value").groupBy("name", "value").count()
    )

    def build_lookup(dimension: Dimension) -> Lookup:
        [key] = dimension.key
        key_counts = counts.filter(counts["name"] == key).selectExpr(
            f"value AS {key}", "count"
        )
        return Lookup(
            number_rows(key_counts.select(key), [key], dimension.id_column),
            [key],
            key_counts,
        )

    return map_concurrently(sales.sparkSession, build_lookup, FACT_DIMENSIONS)


def load_id_lookups(store: Store) -> list[Lookup]:
    """Load surrogate key lookups from the stored dimensions."""
    return build_id_lookups(store.spark, lambda dimension: dimension.stored_ids(store))


def with_dimension_ids(sales: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return ``sales`` with all fact columns except ``sale_id``. Unmatched keys get a null id.

    Unless the caller selects them, Spark prunes each natural key after its join, so rows get
    narrower with every shuffle.
    """
    df = sales
    for lookup in lookups:
        df = lookup.join(df, "left", keys_from=sales)
    return df.withColumnsRenamed(MEASURE_COLUMN_MAPPING)


def write_fact(store: Store, sales: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Overwrite the fact table, sorted by date so that date filters can skip most files."""
    df = with_dimension_ids(sales.select(*FACT_INPUT_COLUMNS), lookups).select(
        *SALE_SORT_COLUMNS
    )
    return store.replace(FACT, number_rows(df, SALE_SORT_COLUMNS, "sale_id"))

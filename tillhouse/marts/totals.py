"""Aggregates per dimension member, used as input to the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_once
from tillhouse.incremental.fact import with_delivered_sales
from tillhouse.operators.members import aggregate_by_key
from tillhouse.scratch import materialize
from tillhouse.store import Store
from tillhouse.warehouse.dimensions import PRODUCTS, Dimension
from tillhouse.warehouse.fact import FACT
from tillhouse.warehouse.staging import staged_sales

# Map each output column to the expression to sum over denormalized sales.
ORDER_TOTALS = {"revenue": "sale_total_price", "order_count": "1"}
RATING_TOTALS = {
    "rating_total": "product_rating",
    "order_count": "1",
    "total_reviews": "product_reviews",
    "total_quantity": "sale_quantity",
}


def rated_products(sales: DataFrame, with_category: bool = True) -> DataFrame:
    """Sum ratings, orders, reviews and units per product, optionally including its category."""
    attributes = ["product_category"] if with_category else []
    return aggregate_by_key(sales, ["product_name"], attributes, RATING_TOTALS)


class WarehouseTotals:
    """Aggregates over a stored warehouse. The two shared across marts are computed only once."""

    def __init__(self, store: Store):
        self.store = store
        self.products_sold = run_once(lambda: materialize(self.members_sold(PRODUCTS)))
        self.products_rated = run_once(
            lambda: materialize(rated_products(self.flat_sales()))
        )

    def flat_sales(self) -> DataFrame:
        """Return the fact table's source sales, including the columns it omits."""
        return with_delivered_sales(self.store, staged_sales(self.store))

    def members_sold(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table with each member's revenue, order count and units sold.

        The fact table is aggregated first, so the join is one-to-one and can't be skewed.
        """
        totals = (
            self.store.read(FACT)
            .groupBy(dimension.id_column)
            .agg(
                F.sum("total_price").alias("revenue"),
                F.count("*").alias("order_count"),
                F.sum("quantity").alias("total_quantity"),
            )
        )
        return self.store.read(dimension.table).join(totals, dimension.id_column)

"""Enrich denormalized sales with canonical dimension attributes.

Sales of the same product may have conflicting categories. To stay consistent with the reports,
analytics use the value from the warehouse dimension rather than the value on each sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.members import aggregate_by_key
from tillhouse.scratch import materialize


def with_dimension_attributes(
    df: DataFrame, sales: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Derive a dimension from ``sales`` and join its ``attributes`` to ``df`` on ``join_key``."""
    dimension = materialize(aggregate_by_key(sales, [join_key], attributes))
    return join_lookup(df, dimension, [join_key], keys_from=sales)


def with_category(sales: DataFrame, *columns: str) -> DataFrame:
    """Select ``product_name`` and ``columns``, and add the canonical ``product_category``."""
    projected = sales.select("product_name", *columns)
    return with_dimension_attributes(
        projected, sales, "product_name", "product_category"
    )


def aggregate_by_product_period(sales: DataFrame, period: Column) -> DataFrame:
    """Pre-aggregate ``revenue`` and ``units`` by product and ``period``, with canonical categories.

    Aggregating first leaves few enough rows per product to resolve its category with a window,
    avoiding a second scan and a join. The sums are partial: each product and period has one row
    per source category.
    """
    partial_sums = sales.groupBy("product_name", "product_category", period).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("units"),
    )
    canonical_category = F.min("product_category").over(
        Window.partitionBy("product_name")
    )
    return partial_sums.withColumn("product_category", canonical_category)


def aggregate_by_category_month(sales: DataFrame) -> DataFrame:
    """Sum ``revenue`` by ``product_category`` and ``month`` (the ``month_number`` index)."""
    product_months = aggregate_by_product_period(sales, month_number().alias("month"))
    return product_months.groupBy("product_category", "month").agg(
        F.sum("revenue").alias("revenue")
    )

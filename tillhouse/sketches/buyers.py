"""Approximate distinct buyer counts by month and category, from stored HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import with_category
from tillhouse.store import Store, Table

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

_GROUP_COLUMNS = ("sale_month", "product_category")

BUYER_SKETCHES = Table(
    "sketches",
    "buyers_by_month_and_category",
    {
        "sale_month": "date",
        "product_category": "string",
        "order_count": "bigint",
        "buyers": "binary",
    },
)


def write_buyer_sketches(store: Store, sales: DataFrame) -> DataFrame:
    """Write one buyer sketch per month and category, and return the stored table."""
    # Hashing first reduces row size and counts the empty email, which a sketch would skip.
    hashed = sales.withColumns(
        {
            "sale_month": F.trunc("sale_date", "month"),
            "buyer": F.xxhash64("customer_email"),
        }
    )
    sketches = (
        with_category(hashed, "sale_month", "buyer")
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("buyer", REGISTER_BITS).alias("buyers"),
        )
    )
    return store.replace(BUYER_SKETCHES, sketches)


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of month and category; rolled-up columns are null.

    Merging sketches counts each customer once, even if they appear in several groups.
    """
    return sketches.cube(*_GROUP_COLUMNS).agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )

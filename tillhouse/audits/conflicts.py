"""Detect conflicting dimension attributes across sales with the same natural key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.columns import NATURAL_KEYS

# The attributes that reports group by, per dimension.
REPORTED_ATTRIBUTES = {
    "customer": ("customer_country",),
    "store": ("store_city", "store_country"),
    "supplier": ("supplier_country",),
    "product": ("product_category", "supplier_name"),
}


def find_attribute_conflicts(
    sales: DataFrame, attributes: Mapping[str, Sequence[str]] = REPORTED_ATTRIBUTES
) -> DataFrame:
    """Find natural keys that have more than one distinct value for an attribute.

    ``smallest_value`` is the value the warehouse uses, ``commonest_value`` is the most frequent
    value, and ``overridden_rows`` counts the sales whose value differs from the warehouse's.
    """
    attribute_structs = [
        f"struct('{dimension}' AS dimension, {NATURAL_KEYS[dimension]} AS natural_key,"
        f" '{name}' AS attribute, {name} AS value)"
        for dimension, names in attributes.items()
        for name in names
    ]
    group_cols = ["dimension", "natural_key", "attribute"]
    return (
        sales.selectExpr(f"inline(array({', '.join(attribute_structs)}))")
        .groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS smallest_value"),
            F.expr("min(struct(-count, value)).value AS commonest_value"),
            F.expr("sum(count) - min_by(count, value) AS overridden_rows"),
        )
        .filter("value_count > 1")
    )

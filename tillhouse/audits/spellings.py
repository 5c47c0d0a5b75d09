"""Detect near-duplicate names, which split a single entity into two dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.text import normalize_text
from tillhouse.operators.near_texts import pairs_within_one_edit
from tillhouse.scratch import materialize
from tillhouse.sources.sales import natural_keys

NAMED_DIMENSIONS = ("store", "supplier", "product")


def find_similar_names(
    sales_df: DataFrame, dimensions: Sequence[str] = NAMED_DIMENSIONS
) -> DataFrame:
    """Find name pairs in each dimension within edit distance 1 after trimming and lowercasing."""
    names_df = (
        natural_keys(sales_df, dimensions)
        .distinct()
        .withColumn("folded", normalize_text("natural_key"))
    )
    pairs_df = pairs_within_one_edit(
        materialize(names_df).filter("folded != ''"), "folded", ["dimension"]
    )
    return pairs_df.selectExpr(
        "one.dimension",
        "least(one.natural_key, other.natural_key) AS name_a",
        "greatest(one.natural_key, other.natural_key) AS name_b",
        "distance",
    )

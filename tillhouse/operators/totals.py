"""Combine rows with table-level or group-level aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ratios import safe_divide
from tillhouse.operators.lookup import join_lookup


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery rather than a window."""
    return df.agg(agg_expr).scalar()


def share_of_total(df: DataFrame, measure: str) -> Column:
    """Return ``measure`` as a fraction of its sum over ``df``, or null if the sum is zero."""
    return safe_divide(measure, global_aggregate(df, F.sum(measure)))


def with_group_total(
    df: DataFrame, population: DataFrame, measure: str, within: Sequence[str]
) -> DataFrame:
    """Add ``group_total``: the sum of ``measure`` in ``population`` for each row's group.

    ``population`` should be stored or checkpointed.
    """
    totals = population.groupBy(*within).agg(F.sum(measure).alias("group_total"))
    return join_lookup(df, totals, within)

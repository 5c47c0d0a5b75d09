"""Aggregate or deduplicate rows to one row per natural key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key, with one value for each attribute and the sums named in ``totals``.

    Conflicting attribute values resolve to the minimum non-null value of each column, so the
    result doesn't depend on the order or the partitioning of the input.
    ``totals`` maps output column names to the SQL expressions to sum.
    """
    min_exprs = [F.expr(f"min({name}) AS {name}") for name in attributes]
    totals = totals or {}
    sum_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()]
    if not attributes:
        return df.groupBy(*key_cols).agg(*sum_exprs)
    # min() on a string forces a sort aggregation. Pre-aggregating to the distinct combinations
    # uses a hash aggregation and leaves only those to be sorted. The filter drops nothing, but
    # without it the optimizer would remove the pre-aggregation as redundant.
    pre_aggregated = df.groupBy(*key_cols, *attributes).agg(
        F.expr("count(*) AS _rows"), *sum_exprs
    )
    final_sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in totals]
    return (
        pre_aggregated.filter("_rows > 0")
        .groupBy(*key_cols)
        .agg(*min_exprs, *final_sum_exprs)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the greatest ``order_by`` values.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*").select(*df.columns)

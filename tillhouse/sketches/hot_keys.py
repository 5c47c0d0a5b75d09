"""Heavy-hitter detection for key columns, in a single pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_MIN_SHARE = 0.01
# Partial sketches are merged in this many groups first, so no single task receives them all.
MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, key_cols: Sequence[str], share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Return the values of each string column in ``key_cols`` with at least ``share`` of the rows.

    There are no false negatives, no value below half that share is returned, and the error in
    ``approx_rows`` is less than a quarter of ``share`` times ``total_rows``. These bounds of the
    Misra-Gries sketch are deterministic, not probabilistic.
    """
    # With m counters the error is at most 3.5 / m of the row count.
    num_counters = math.ceil(16 / share)
    share_threshold = 0.75 * share
    structs = ", ".join(
        f"struct('{key}' AS key_column, {key} AS key_value)" for key in key_cols
    )
    key_values = df.selectExpr(f"inline(array({structs}))").withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    )
    sketches = (
        key_values.groupBy("key_column", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS summary"),
            F.count("*").alias("total_rows"),
        )
        .groupBy("key_column")
        .agg(
            F.expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(summary, {math.ceil(2 / share)})"
    return sketches.selectExpr(
        "key_column", f"inline({top_k_expr}) AS (key_value, approx_rows)", "total_rows"
    ).filter(F.col("approx_rows") >= share_threshold * F.col("total_rows"))

"""Globally ordered row numbers and running totals, without a single-partition window.

Both operators range-partition the rows, compute within each partition, and add an offset for the
preceding partitions. The partitioned rows are checkpointed first: Spark resamples range bounds for
every job, so the offsets match the rows only if the partitioning is materialized.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive bigint ids from ``after + 1`` in ascending ``order_by`` order, nulls last.

    Tied rows get consecutive ids in no particular order.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    # Using the input partition id as the last range key spreads duplicates across partitions.
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_id = after + 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_position
        next_id += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return partitioned.withColumn(id_col, F.col("_position") + offset).drop(
        "_range", "_position"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each SQL expression in ``sums``.

    These are the cumulative sum through the current row and the total for its ``within`` group.
    Summing ``1`` gives the row number. Groups can be any size, because a large one spans several
    partitions. Group columns and summed values must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_cols = ["_range", *within]
    segment_window = Window.partitionBy(*segment_cols).orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    total_exprs = []
    for name, expr in sums.items():
        total = F.sum(F.expr(expr))
        prior_sum = F.zeroifnull(f"_before_{name}")
        other_sum = F.zeroifnull(f"_elsewhere_{name}")
        total_exprs.append(
            (total.over(running_window) + prior_sum).alias(f"running_{name}")
        )
        total_exprs.append(
            (total.over(full_window) + other_sum).alias(f"overall_{name}")
        )
    offsets = F.broadcast(_compute_range_offsets(partitioned, sums, within))
    return partitioned.join(offsets, segment_cols, "left").select(
        *df.columns, *total_exprs
    )


def _compute_range_offsets(
    partitioned: DataFrame, sums: Mapping[str, str], within: Sequence[str]
) -> DataFrame:
    """For each segment of a multi-partition group, sum the preceding and all other segments.

    A segment is a group's rows in one partition. Only the first and last group of a partition can
    cross its bounds, so the result has at most two rows per partition regardless of data size.
    """
    segment_totals = partitioned.groupBy("_range", *within).agg(
        *[F.expr(f"sum({expr}) AS _piece_{name}") for name, expr in sums.items()]
    )
    group_window = Window.partitionBy(*within).orderBy("_range")
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offsets = [F.count("*").over(full_window).alias("_pieces")]
    for name in sums:
        subtotal = F.col(f"_piece_{name}")
        offsets.append(F.sum(subtotal).over(prior_window).alias(f"_before_{name}"))
        offsets.append(
            (F.sum(subtotal).over(full_window) - subtotal).alias(f"_elsewhere_{name}")
        )
    return segment_totals.select("_range", *within, *offsets).filter("_pieces > 1")

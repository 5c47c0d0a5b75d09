"""Mitigate data skew by detecting hot keys and salting them across several tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
# Split each key so that no salt bucket exceeds a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4


class HotKeys:
    """The hot keys in the ``on`` columns, and the number of salt buckets for each.

    Keys are detected by sampling ``rows``, which affects task balance but never the result.
    Each holds a minimum share of the sample, so there are fewer of them than
    ``SPLITS_PER_PARTITION`` times the number of shuffle partitions, and they are safe to broadcast.
    Pass ``counts``, with a precomputed ``count`` per key, to avoid scanning ``rows``.
    Pass ``partitions`` if the shuffle doesn't use the session's partition count.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        counts: DataFrame | None = None,
        partitions: int | None = None,
    ):
        self.on = list(on)
        partitions = partitions or shuffle_partitions(rows.sparkSession)
        if counts is None:
            counts = (
                rows.select(*on)
                .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(*on)
                .count()
            )
        share = F.try_divide(F.col("count"), counts.agg(F.sum("count")).scalar())
        splits = F.ceil(share * SPLITS_PER_PARTITION * partitions).cast("int")
        self.pieces = materialize(
            counts.select(*on, splits.alias("_pieces")).filter("_pieces > 1")
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Add ``_salt``: a 1-based bucket number for hot keys, and 0 for all other keys.

        The salt is derived from the input partition id, so it is stable across task retries.
        """
        return self._with_salt(rows, "coalesce(spark_partition_id() % _pieces + 1, 0)")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row for every ``_salt`` that ``split`` can assign to its key."""
        return self._with_salt(
            lookup_df, "explode(coalesce(sequence(1, _pieces), array(0)))"
        )

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(F.broadcast(self.pieces), self.on, "left")
        return joined.selectExpr("* EXCEPT (_pieces)", f"{salt_expr} AS _salt")

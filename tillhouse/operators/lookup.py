"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.skew import HotKeys
from tillhouse.scratch import materialize

BYTES_PER_VALUE = 8
BYTES_PER_ROW = 16


class Lookup:
    """A lookup table with one or a few rows per key, sized once and reused across joins.

    It is broadcast only if it is within the session's broadcast threshold. Otherwise a shuffle
    join is used, with hot keys salted across several tasks. The table is read more than once, so
    it should be stored or checkpointed. Pass ``key_counts``, the ``count`` of each key on the left
    side of the join, to skip sampling for hot keys.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        key_counts: DataFrame | None = None,
    ):
        self.table = lookup_df
        self.key_counts = key_counts
        self.on = list(on)
        self.is_small = fits_broadcast(lookup_df)

    def join(
        self, df: DataFrame, how: str = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join.

        If given, ``keys_from``, a cheaper DataFrame with the same keys, is sampled for hot keys.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        hot_keys = HotKeys(
            df if keys_from is None else keys_from, self.on, self.key_counts
        )
        joined = hot_keys.split(df).join(
            hot_keys.replicate(self.table), [*self.on, "_salt"], how
        )
        return joined.drop("_salt")

    def narrowed_to(self, df: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in ``df``, if they are few, to avoid shuffling it."""
        if self.is_small:
            return self
        key_lookup = Lookup(df.select(*self.on).distinct(), self.on)
        if not key_lookup.is_small:
            return self
        return Lookup(materialize(key_lookup.join(self.table, "left_semi")), self.on)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df, on).join(df, how, keys_from)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of ``df`` fits the broadcast threshold."""
    threshold = _broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    size_exprs = [f"{BYTES_PER_ROW + BYTES_PER_VALUE * len(df.columns)}L"]
    for name, sql_type in df.dtypes:
        if sql_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif sql_type.startswith(("array", "struct", "map")):
            size_exprs.append(f"coalesce(2 * octet_length(to_json({name})), 0)")
    [(size_bytes,)] = df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()
    return (size_bytes or 0) <= threshold


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)

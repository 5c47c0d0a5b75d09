"""Intermediate tables for multi-pass operators, and helpers to join results back to the input."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, scratch_path
from tillhouse.session import session_settings
from tillhouse.store import resolve_hadoop_path

# Shuffle files are never reread once a pass is written, so they can be cleaned up eagerly.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
ROWS_PER_TASK = 100_000


class Workspace:
    """Context manager for a temporary directory in shared scratch storage, deleted on exit.

    Its tables survive executor loss. Spark also knows their actual size and can split a skewed key
    when joining two of them, which it can't do while one side is still being aggregated.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = scratch_path(spark, "work")
        self._numbers = count()
        self._catalog_names: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._catalog_names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        fs, path = resolve_hadoop_path(self.spark, self._folder)
        fs.delete(path, True)

    def save(self, df: DataFrame, input_rows: int | None = None) -> DataFrame:
        """Write ``df`` to a temporary table that stays readable until the context exits.

        Steps with little work per row can pass ``input_rows`` to cap the number of tasks and files
        by row count, regardless of the session's shuffle partition count.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        if input_rows is not None:
            df = df.coalesce(input_rows // ROWS_PER_TASK + 1)
        with session_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like ``save``, but bucket by ``key`` so that grouping or joining on it needs no shuffle.

        Only the catalog stores bucketing metadata, so the table is registered there until exit.
        """
        name = f"work_{uuid.uuid4().hex}"
        path = f"{self._folder}/{next(self._numbers)}"
        self._catalog_names.append(name)
        num_buckets = min(
            num_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        with session_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.bucketBy(num_buckets, key).saveAsTable(name, "parquet", path=path)
        return self.spark.table(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it stays readable after the context exits."""
        with session_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            # A DataFrame captures this setting at creation, so create a new one here.
            return materialize(df.select("*"))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns for use as a join key. Never null."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns of ``df`` through a left join, avoiding column name collisions.

    ``build_columns`` receives the ``lookup`` row whose ``key`` column equals ``join_key`` as a
    struct, or null if there is no match.
    """
    existing_names = {name.lower() for name in df.columns}
    temp_col = next(
        name for i in count() if (name := f"found_{i}") not in existing_names
    )
    lookup_row = F.col(temp_col)
    joined = df.join(
        lookup.select(F.struct("*").alias(temp_col)),
        join_key == lookup_row["key"],
        "left",
    )
    return joined.withColumns(dict(build_columns(lookup_row))).drop(temp_col)

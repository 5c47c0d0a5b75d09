"""Spark session setup and tuning for these jobs.

The settings cover performance and cleanup. No exact result depends on them, so any session works.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Let Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single rebuild generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# HotSpot doesn't JIT-compile methods over 8,000 bytes, and whole-stage codegen for all 50 sale
# columns exceeds that. With this limit Spark falls back to generating smaller methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# AQE coalesces small partitions by input size, without accounting for join fan-out.
FAN_OUT_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2MB"}
FAN_OUT_ROWS_PER_TASK = 1_000_000
PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

QUERY_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    # Split a skewed join even when an aggregation on the same key follows it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting sales: use a shuffled hash join if each dimension partition fits a hash table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` override any default, ``spark-submit`` only query defaults."""
    builder = SparkSession.Builder().appName("tillhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in get_unset_defaults(spark, QUERY_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``rows_per_task``."""
    return max(shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that aren't explicitly set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tuned_for_wide_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune any session for writing all 50 sale columns, keeping explicit settings."""
    return session_settings(spark, get_unset_defaults(spark, WIDE_ROW_SETTINGS))


def tuned_for_fan_out(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily limit task size for joins that fan out to about ``row_count`` rows."""
    partitions = partitions_for(spark, row_count, FAN_OUT_ROWS_PER_TASK)
    names = PARTITION_COUNT_SETTINGS if partitions > shuffle_partitions(spark) else ()
    return session_settings(
        spark, {**FAN_OUT_SETTINGS, **dict.fromkeys(names, str(partitions))}
    )

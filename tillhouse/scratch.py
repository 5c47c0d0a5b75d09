"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

No result lives only on an executor, so a job survives losing any of them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from the lineage.

    Streaming jobs use this across the writes of a micro-batch, where checkpoints would accumulate.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

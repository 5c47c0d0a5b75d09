"""Streaming sinks that write one partition per micro-batch.

A replayed batch overwrites only its own partition, which gives exactly-once semantics. Write cost
scales with the size of the batch rather than the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.members import latest_per_key
from tillhouse.store import Store, Table

BATCH_ID_COLUMN = "batch_id"


def live_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a table in the ``live`` area, which holds streaming output."""
    return Table("live", name, columns)


@dataclass(frozen=True)
class BatchFolderSink:
    """Base sink partitioned by batch id. Subclasses decide which partitions hold current rows."""

    table: Table

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id``."""
        store.replace_partitions(
            self.by_batch(), df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id))
        )

    def batch_ids(self, store: Store) -> list[int]:
        """Return the ids of the batches that wrote rows, in ascending order."""
        return sorted(
            int(name.split("=")[1])
            for name in store.entries(self.table, f"{BATCH_ID_COLUMN}=*")
        )

    def read_batches(self, store: Store, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch id column."""
        return store.read_folders(
            self.by_batch(), [f"{BATCH_ID_COLUMN}={batch}" for batch in batch_ids]
        )

    def read_batch(self, store: Store, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it wrote no rows."""
        has_rows = store.exists(self.table, f"{BATCH_ID_COLUMN}={batch_id}")
        return self.read_batches(store, [batch_id] if has_rows else []).drop(
            BATCH_ID_COLUMN
        )

    def by_batch(self) -> Table:
        columns = {**self.table.columns, BATCH_ID_COLUMN: "bigint"}
        return replace(
            self.table, columns=columns, partitions={BATCH_ID_COLUMN: BATCH_ID_COLUMN}
        )


class AppendSink(BatchFolderSink):
    """Sink that appends each batch to the table."""

    def read(self, store: Store) -> DataFrame:
        return self.read_batches(store, self.batch_ids(store)).drop(BATCH_ID_COLUMN)


class SnapshotSink(BatchFolderSink):
    """Sink that rewrites a small table on every batch. Readers always see a complete snapshot."""

    def read(self, store: Store) -> DataFrame:
        return self.read_batches(store, self.batch_ids(store)[-1:]).drop(
            BATCH_ID_COLUMN
        )


@dataclass(frozen=True)
class UpsertSink(BatchFolderSink):
    """Merge-on-read sink that upserts rows by ``key``.

    Each batch writes only changed rows, and reads return the latest row per key. A full snapshot
    is written every ``snapshot_every`` batches, so readers scan at most that many partitions and
    older ones can be expired. Do not change ``snapshot_every`` for an existing table.
    """

    key: tuple[str, ...]
    snapshot_every: int = 100

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.snapshot_every == 0:
            previous_batch_ids = [
                batch for batch in self.batch_ids(store) if batch < batch_id
            ]
            updates = self.table.conform(df).withColumn(
                BATCH_ID_COLUMN, F.lit(batch_id)
            )
            df = self._newest(self._versions(store, previous_batch_ids).union(updates))
        super().write(store, df, batch_id)

    def read(self, store: Store) -> DataFrame:
        return self._newest(self._versions(store, self.batch_ids(store)))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, [BATCH_ID_COLUMN]).drop(
            BATCH_ID_COLUMN
        )

    def _versions(self, store: Store, batch_ids: Sequence[int]) -> DataFrame:
        """Read the latest snapshot in ``batch_ids`` and the batches that follow it."""
        snapshot_id = max(
            (batch for batch in batch_ids if batch % self.snapshot_every == 0),
            default=0,
        )
        return self.read_batches(
            store, [batch for batch in batch_ids if batch >= snapshot_id]
        )

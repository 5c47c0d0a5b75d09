"""Helpers for injecting failures into a job and inspecting the files it wrote."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.store import Store, Table


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary job failure."""


class FailingStore(Store):
    """A store that simulates a partial write by failing after writing one row to the given table."""

    def __init__(self, store: Store, table_name: str):
        super().__init__(store.spark, store.root)
        self.table_name = table_name

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        return self._write(super().replace, table, df)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        self._write(super().replace_partitions, table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(super().append, table, df)

    def _write(self, write_fn, table: Table, df: DataFrame):
        if table.name != self.table_name or table.area.startswith("pending"):
            return write_fn(table, df)
        write_fn(table, df.checkpoint().limit(1))
        raise SimulatedFailure(table.name)


def list_data_files(store: Store, table: Table) -> set[str]:
    """Return the relative paths of the table's Parquet files. Each write uses new file names."""
    table_dir = Path(store.path(table))
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}

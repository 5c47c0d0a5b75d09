"""Overwrite tables with versions derived from their own data, without data loss on failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.concurrency import map_concurrently
from tillhouse.session import tuned_for_wide_rows
from tillhouse.store import Store, Table
from tillhouse.warehouse.fact import FACT

TableVersions = Mapping[Table, DataFrame]


def rewrite_tables(
    store: Store,
    job: str,
    tables: Sequence[Table],
    build_versions: Callable[[], TableVersions],
) -> None:
    """Write new versions of all ``tables`` to a pending area before overwriting the originals.

    Does nothing if ``build_versions`` returns no tables. If a previous run failed mid-overwrite,
    resumes from its pending versions instead of recomputing them, unless a rebuild has run since.
    """
    journal = Table(f"pending_{job}", "journal", {"unused": "int"})
    pending = {table: replace(table, area=journal.area) for table in tables}
    warehouse_run_id, run_id = store.finished_by(FACT), store.finished_by(journal)

    def truncate(table: Table) -> None:
        store.replace(table, table.empty(store.spark))

    def publish(table: Table) -> None:
        store.replace(table, store.read(pending[table]))
        store.mark_finished(table, run_id)

    with tuned_for_wide_rows(store.spark):
        if run_id is None or warehouse_run_id not in (None, run_id):
            versions = build_versions()
            if not versions:
                return
            map_concurrently(
                store.spark,
                lambda table: store.replace(pending[table], versions[table]),
                tables,
            )
            run_id = warehouse_run_id or "unbuilt"
            truncate(journal)
            store.mark_finished(journal, run_id)
        map_concurrently(store.spark, publish, tables)
    truncate(journal)
    map_concurrently(store.spark, truncate, pending.values())


def read_or_empty(store: Store, table: Table) -> DataFrame:
    """Read the table, or return an empty DataFrame if it doesn't exist."""
    return store.read(table) if store.exists(table) else table.empty(store.spark)

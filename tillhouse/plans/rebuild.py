"""Rebuild the warehouse and the reports from scratch, or resume an interrupted rebuild.

Surrogate keys are assigned in natural key order, so a rebuild overwrites every table and never
appends. Each table is marked with the run id once it is completely written. Rerunning a job with
the same ``run_id`` skips the completed tables and rebuilds the rest; a new id rebuilds everything.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from tillhouse.concurrency import map_concurrently, run_once
from tillhouse.marts.catalog import MARTS
from tillhouse.marts.totals import WarehouseTotals
from tillhouse.session import tuned_for_wide_rows
from tillhouse.sources.csv_loads import TEXT_LOAD, TYPED_LOAD, stored_sources
from tillhouse.sources.sales import Sources
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import DIMENSIONS
from tillhouse.warehouse.fact import FACT, load_id_lookups, write_fact
from tillhouse.warehouse.staging import STAGING, staged_sales, write_staging
from tillhouse.warehouse.star import build_dimension_writers

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (STAGING, *(dimension.table for dimension in DIMENSIONS), FACT)

# Tables that don't depend on each other, mapped to their writer functions.
Stage = Mapping[Table, Callable[[], object]]


class IncompleteWarehouseError(RuntimeError):
    """The stored warehouse tables aren't the complete output of a single run."""


def get_warehouse_run_id(store: Store) -> str:
    """Return the id of the run that built the warehouse; raise unless one run wrote all of it."""
    run_ids = {table.name: store.finished_by(table) for table in WAREHOUSE_TABLES}
    if None in run_ids.values() or len(set(run_ids.values())) > 1:
        raise IncompleteWarehouseError(
            f"finish the warehouse first; its tables are from runs {run_ids}"
        )
    return run_ids[FACT.name]


def build_warehouse(store: Store, sources: Sources, run_id: str | None = None) -> None:
    """Write staging, the six dimensions and the fact table. The sources are read only once."""
    _run_stages(store, _warehouse_stages(store, lambda: sources), run_id)


def build_reports(store: Store, run_id: str | None = None) -> None:
    """Write the six report tables using only the stored warehouse."""
    get_warehouse_run_id(store)
    _run_stages(store, [_report_stage(store)], run_id)


def rebuild(store: Store, sources: Sources, run_id: str | None = None) -> None:
    """Write the warehouse and then the reports."""
    _run_stages(
        store,
        [*_warehouse_stages(store, lambda: sources), _report_stage(store)],
        run_id,
    )


def rebuild_from_files(
    store: Store, typed_dir: str, text_dir: str, run_id: str | None = None
) -> None:
    """Load both CSV directories, skipping rejected files, and rebuild from them."""
    load_stage = {
        TYPED_LOAD.table: partial(TYPED_LOAD.run, store, typed_dir),
        TEXT_LOAD.table: partial(TEXT_LOAD.run, store, text_dir),
    }
    warehouse_stages = _warehouse_stages(store, partial(stored_sources, store))
    _run_stages(store, [load_stage, *warehouse_stages, _report_stage(store)], run_id)


def _warehouse_stages(store: Store, get_sources: Callable[[], Sources]) -> list[Stage]:
    get_sales = run_once(partial(staged_sales, store))
    return [
        {STAGING: lambda: write_staging(store, get_sources())},
        build_dimension_writers(store, get_sales),
        {FACT: lambda: write_fact(store, get_sales(), load_id_lookups(store))},
    ]


def _report_stage(store: Store) -> Stage:
    totals = WarehouseTotals(store)
    return {mart.table: partial(mart.write_from_warehouse, totals) for mart in MARTS}


def _run_stages(store: Store, stages: Sequence[Stage], run_id: str | None) -> None:
    """Run the stages in order. A failure stops the run before any later stage."""
    run_id = run_id or uuid.uuid4().hex
    if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
        raise ValueError(
            f"a run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
        )
    log.info("run %s writes to %s", run_id, store.root)

    def run_step(step: tuple[Table, Callable[[], object]]) -> None:
        table, write = step
        write()
        store.mark_finished(table, run_id)
        log.info("finished %s", table.name)

    inputs_changed = False
    for stage in stages:
        pending = [
            (table, write)
            for table, write in stage.items()
            if inputs_changed or store.finished_by(table) != run_id
        ]
        with tuned_for_wide_rows(store.spark):
            map_concurrently(store.spark, run_step, pending)
        inputs_changed = bool(pending)

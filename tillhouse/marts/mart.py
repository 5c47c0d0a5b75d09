"""Shared definitions for all data marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.marts.totals import WarehouseTotals
from tillhouse.operators.stacking import union_with_labels
from tillhouse.scratch import materialize
from tillhouse.store import Store, Table


@dataclass(frozen=True, eq=False)
class Mart:
    """A report table, its two rollup functions, and its sections keyed by ``report_section``.

    The ``key`` columns uniquely identify a row within a section.
    """

    table: Table
    rollup_sales: Callable[[DataFrame], DataFrame]
    rollup_warehouse: Callable[[WarehouseTotals], DataFrame]
    sections: Mapping[str, Callable[[DataFrame], DataFrame]]
    key: tuple[str, ...]
    revenue_column: str | None = "revenue"

    def write_from_sales(self, store: Store, sales: DataFrame) -> DataFrame:
        """Overwrite the report table directly from sales, without building a warehouse."""
        return self._write(store, self.rollup_sales(sales))

    def write_from_warehouse(self, totals: WarehouseTotals) -> DataFrame:
        """Overwrite the report table in the warehouse's store, reading only from the warehouse."""
        return self._write(totals.store, self.rollup_warehouse(totals))

    def _write(self, store: Store, rollup: DataFrame) -> DataFrame:
        materialized = materialize(rollup)
        sections = {
            label: build(materialized) for label, build in self.sections.items()
        }
        return store.replace(self.table, union_with_labels("report_section", sections))


def report_table(name: str, **columns: str) -> Table:
    """Define a table in the reports area with a ``report_section`` discriminator column."""
    return Table("reports", name, {"report_section": "string", **columns})

"""Write the dimension tables concurrently, then the fact table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import map_concurrently, run_once
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import DIMENSIONS, Dimension
from tillhouse.warehouse.fact import load_id_lookups, write_fact


def build_dimension_writers(
    store: Store, get_sales: Callable[[], DataFrame]
) -> dict[Table, Callable[[], DataFrame]]:
    """Map each dimension table to a function that overwrites it. Writers can run concurrently.

    A child reuses its parent's surrogate keys without waiting for the parent table to be written.
    """

    def assign_ids(dimension: Dimension) -> DataFrame:
        return dimension.numbered(get_sales())

    member_loaders = {
        dimension: run_once(partial(assign_ids, dimension)) for dimension in DIMENSIONS
    }

    def write_dimension(dimension: Dimension) -> DataFrame:
        members = member_loaders[dimension]()
        parent = dimension.parent
        parent_ids = parent.ids(member_loaders[parent]()) if parent else None
        return store.replace(dimension.table, dimension.linked(members, parent_ids))

    return {
        dimension.table: partial(write_dimension, dimension) for dimension in DIMENSIONS
    }


def write_dimensions(
    store: Store, sales: DataFrame, dimensions: Collection[Dimension] = DIMENSIONS
) -> None:
    """Overwrite the given dimensions and their parents directly from denormalized sales."""
    writers = build_dimension_writers(store, lambda: sales)
    parents = [dimension.parent for dimension in dimensions if dimension.parent]
    map_concurrently(
        store.spark,
        lambda dimension: writers[dimension.table](),
        {*dimensions, *parents},
    )


def write_star(store: Store, sales: DataFrame) -> None:
    """Overwrite all dimensions and then the fact table, for jobs that skip staging."""
    write_dimensions(store, sales)
    write_fact(store, sales, load_id_lookups(store))

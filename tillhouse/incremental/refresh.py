"""Apply a delivery incrementally, producing the same report metrics as a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.fact import MembersByDimension, append_sales
from tillhouse.incremental.intake import ingest_delivery
from tillhouse.incremental.rewrite import TableVersions, rewrite_tables
from tillhouse.operators.lookup import join_lookup
from tillhouse.plans.rebuild import build_reports
from tillhouse.sources import feed
from tillhouse.store import Store
from tillhouse.warehouse.dimensions import DIMENSIONS, Dimension

_TABLES = [dimension.table for dimension in DIMENSIONS]


def refresh(store: Store, delivery: DataFrame) -> None:
    """Load each valid message once into staging, dimensions and fact, and rebuild the six reports.

    Invalid messages are quarantined and existing ids are preserved. As in a rebuild, each dimension
    attribute takes its minimum value, so a refresh is idempotent and independent of delivery order.
    """
    incoming_members: MembersByDimension = {}

    def build_updated_dimensions() -> TableVersions:
        return {
            dimension.table: _with_smallest_values(store, dimension, members)
            for dimension, members in incoming_members.items()
        }

    # Recover the dimensions from any interrupted refresh before looking up ids.
    rewrite_tables(store, "refresh", _TABLES, dict)
    messages = feed.validate_delivery(delivery)
    ingest_delivery(store, messages)
    append_sales(store, messages, on_members=incoming_members.update)
    rewrite_tables(store, "refresh", _TABLES, build_updated_dimensions)
    build_reports(store)


def _with_smallest_values(
    store: Store, dimension: Dimension, incoming: DataFrame
) -> DataFrame:
    """Join stored members one-to-one to ``incoming`` on id and keep each attribute's minimum."""
    stored, id_column, parent = (
        store.read(dimension.table),
        dimension.id_column,
        dimension.parent,
    )
    attributes = [
        name
        for name in stored.columns
        if name not in (id_column, *dimension.stored_key)
    ]
    min_exprs = {name: F.least(name, f"new_{name}") for name in attributes}
    if parent and parent.id_column in attributes:
        # Choose the foreign key by the parent's natural key, as appended ids aren't in key order.
        [parent_key], foreign_key = parent.key, parent.id_column
        stored = join_lookup(stored, parent.stored_ids(store), [foreign_key])
        min_exprs[foreign_key] = F.expr(
            f"IF(new_{parent_key} < {parent_key}, new_{foreign_key}, {foreign_key})"
        )
        attributes.append(parent_key)
    new_values = incoming.selectExpr(
        id_column, *[f"{name} AS new_{name}" for name in attributes]
    )
    return stored.join(new_values, id_column, "left").withColumns(min_exprs)

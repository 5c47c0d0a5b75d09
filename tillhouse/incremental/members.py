"""Load dimensions incrementally while preserving existing surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, join_lookup
from tillhouse.operators.members import latest_per_key
from tillhouse.operators.ordering import number_rows, with_running_totals
from tillhouse.operators.stacking import union_with_labels
from tillhouse.scratch import materialize
from tillhouse.sources import feed
from tillhouse.sources.sales import natural_keys
from tillhouse.store import Store
from tillhouse.warehouse.dimensions import CUSTOMERS, Dimension

# Upserted files also record the source message of each customer's attributes. These columns are
# hidden from readers of the dimension. In rebuilt files they are null, older than any message.
VERSIONED_CUSTOMERS = replace(
    CUSTOMERS.table, columns={**CUSTOMERS.table.columns, **feed.ENVELOPE_COLUMNS}
)


def add_new_members(
    store: Store, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Append new ``members`` to the dimension and return all incoming members with their ids."""
    existing, new = _assign_surrogate_keys(store, dimension, members)
    if not new.isEmpty():
        store.append(dimension.table, new)
    return existing.unionByName(new)


def upsert_customers(store: Store, delivery: DataFrame) -> DataFrame:
    """Upsert each customer's attributes from their latest valid message across all deliveries.

    Existing emails keep their id and new ones get the next ids in email order. Only partitions with
    an affected customer are rewritten. Returns those customers as stored, with an ``action`` of
    'updated' or 'inserted'. Late or redelivered messages never overwrite newer data.
    """
    table = VERSIONED_CUSTOMERS
    order_by = feed.MESSAGE_ORDER
    incoming = feed.parse_valid_messages(delivery).select(
        *CUSTOMERS.key, *order_by, *CUSTOMERS.attributes
    )
    latest = materialize(latest_per_key(incoming, CUSTOMERS.key, order_by))
    existing, new = _assign_surrogate_keys(store, CUSTOMERS, latest)
    upserts = union_with_labels("action", {"updated": existing, "inserted": new})

    actions = Lookup(upserts.select("customer_id", "action"), ["customer_id"])
    stored = store.read_partitions_of(table, upserts)
    versions = actions.join(stored, "left_semi").unionByName(upserts.drop("action"))
    merged = latest_per_key(versions, ["customer_id"], order_by)
    store.replace_partitions(
        table, actions.join(stored, "left_anti").unionByName(merged)
    )
    return actions.join(store.read(CUSTOMERS.table))


def build_id_mapping(sales: DataFrame, added_sales: DataFrame) -> DataFrame:
    """Map each member's id in a rebuild from ``sales`` to its id once ``added_sales`` is included.

    ``old_id`` is null for members that appear only in the added sales. Use the mapping to migrate
    tables outside the warehouse that reference the old ids.
    """
    keys = union_with_labels(
        "origin", {"old": natural_keys(sales), "added": natural_keys(added_sales)}
    )
    members = keys.groupBy("dimension", "natural_key").agg(
        F.expr("any(origin = 'old') AS is_old")
    )
    count_exprs = {"old": "IF(is_old, 1, 0)", "all": "1"}
    return with_running_totals(
        members, ["natural_key"], count_exprs, within=["dimension"]
    ).selectExpr(
        "dimension",
        "natural_key",
        "IF(is_old, running_old, NULL) AS old_id",
        "running_all AS new_id",
    )


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if there is none."""
    [(max_id,)] = df.agg(F.max(id_column)).collect()
    return max_id or 0


def _assign_surrogate_keys(
    store: Store, dimension: Dimension, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return existing ``members`` with their ids, and new ones with the next ids in key order.

    The stored table is first filtered to the incoming keys, so a small delivery never shuffles a
    large dimension.
    """
    key = dimension.stored_key
    id_column = dimension.id_column
    stored_ids = dimension.stored_ids(store)
    matched_ids = join_lookup(stored_ids, members.select(*key), key, "left_semi")
    joined = materialize(members.join(matched_ids, key, "left"))
    new = joined.filter(F.isnull(id_column)).drop(id_column)
    new_with_ids = number_rows(
        new, key, id_column, after=get_max_id(stored_ids, id_column)
    )
    return joined.filter(F.isnotnull(id_column)), new_with_ids

"""Append sales from feed deliveries to the fact table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.incremental.intake import FEED_STAGING, filter_new_messages
from tillhouse.incremental.members import add_new_members, get_max_id
from tillhouse.operators.ordering import number_rows
from tillhouse.scratch import materialize
from tillhouse.sources import feed
from tillhouse.sources.columns import SALE_COLUMNS
from tillhouse.store import Store
from tillhouse.warehouse.dimensions import (
    CHILD_DIMENSIONS,
    DIMENSIONS,
    PARENT_DIMENSIONS,
    Dimension,
)
from tillhouse.warehouse.fact import (
    FACT,
    FACT_INPUT_COLUMNS,
    build_id_lookups,
    with_dimension_ids,
)

# Appended files have an extra message_id column, which is hidden from FACT readers and null in
# rebuilt files. Storing it in the same files avoids a second table that could get out of sync.
FACT_WITH_MESSAGES = replace(FACT, columns={"message_id": "bigint", **FACT.columns})

DIMENSION_INPUT_COLUMNS = [
    name for dimension in DIMENSIONS for name in (*dimension.key, *dimension.attributes)
]

MembersByDimension = dict[Dimension, DataFrame]


def append_sales(
    store: Store,
    delivery_df: DataFrame,
    on_members: Callable[[MembersByDimension], None] | None = None,
) -> DataFrame:
    """Insert new dimension members, then append each valid message to the fact table exactly once.

    Existing rows and ids are unchanged; new sale ids continue the sequence in ``message_id`` order.
    Only ids are read from the last rebuild's files, where a retraction may have left gaps.
    Returns the delivery's stored fact rows. The ``on_members`` callback receives the delivery's
    dimension members, with their surrogate keys and minimum delivered attribute values.
    """
    sales_df = materialize(
        feed.get_unique_valid_sales(
            delivery_df, *dict.fromkeys([*FACT_INPUT_COLUMNS, *DIMENSION_INPUT_COLUMNS])
        )
    )
    members_by_dimension = _extend_dimensions(store, sales_df)
    if on_members:
        on_members(members_by_dimension)
    id_lookups = build_id_lookups(
        store.spark, lambda dimension: dimension.ids(members_by_dimension[dimension])
    )

    max_rebuilt_id = get_max_id(
        store.read(FACT_WITH_MESSAGES).filter("message_id IS NULL"), "sale_id"
    )

    def read_appended_sales() -> DataFrame:
        return store.read(FACT_WITH_MESSAGES).filter(F.col("sale_id") > max_rebuilt_id)

    new_sales_df = filter_new_messages(
        read_appended_sales(),
        sales_df.select("message_id", *FACT_INPUT_COLUMNS),
        delivery_df,
    )
    max_sale_id = max(max_rebuilt_id, get_max_id(read_appended_sales(), "sale_id"))
    numbered_df = number_rows(
        new_sales_df, ["message_id"], "sale_id", after=max_sale_id
    )
    store.append(FACT_WITH_MESSAGES, with_dimension_ids(numbered_df, id_lookups))
    return read_appended_sales().join(sales_df, "message_id", "left_semi")


def with_delivered_sales(store: Store, sales_df: DataFrame) -> DataFrame:
    """Union ``sales_df`` with the staged feed sales added to the fact table since its rebuild."""
    if not store.exists(FEED_STAGING):
        return sales_df
    message_ids_df = store.read(FACT_WITH_MESSAGES).select("message_id")
    delivered_df = store.read(FEED_STAGING).join(
        message_ids_df, "message_id", "left_semi"
    )
    conformed_df = replace(FEED_STAGING, columns=SALE_COLUMNS).conform(delivered_df)
    return sales_df.select(*SALE_COLUMNS).union(conformed_df)


def _extend_dimensions(store: Store, sales_df: DataFrame) -> MembersByDimension:
    """Insert new dimension members, parents first; return all members in ``sales_df`` with ids."""
    members_by_dimension: MembersByDimension = {}

    def extend_dimension(dimension: Dimension) -> DataFrame:
        parent = dimension.parent
        parent_ids_df = parent.ids(members_by_dimension[parent]) if parent else None
        members_df = dimension.linked(
            materialize(dimension.members(sales_df)), parent_ids_df
        )
        return add_new_members(store, dimension, members_df)

    for dimensions in (PARENT_DIMENSIONS, CHILD_DIMENSIONS):
        members_by_dimension.update(
            zip(dimensions, map_concurrently(store.spark, extend_dimension, dimensions))
        )
    return members_by_dimension

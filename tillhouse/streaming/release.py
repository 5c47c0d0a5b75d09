"""Move parked sales to the streaming fact table once their dimension rows have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.rewrite import TableVersions, rewrite_tables
from tillhouse.scratch import materialize
from tillhouse.store import Store
from tillhouse.streaming.feed import MATCHED_SALES, PARKED_SALES
from tillhouse.streaming.sinks import BATCH_ID_COLUMN
from tillhouse.warehouse.fact import (
    FACT_DIMENSIONS,
    load_id_lookups,
    with_dimension_ids,
)

_ID_COLUMNS = [dimension.id_column for dimension in FACT_DIMENSIONS]


def reprocess_parked_sales(store: Store, release_id: int) -> None:
    """Move parked sales that now match all four dimensions to ``MATCHED_SALES``.

    ``release_id`` starts at 1 and is stored as a negative batch id, which the stream never uses.
    Rerunning or restarting a release neither loses nor duplicates rows. Keep the stream stopped
    until the release has finished.
    """
    if release_id < 1:
        raise ValueError("releases are numbered from 1")

    def release_matched_sales() -> TableVersions:
        parked = PARKED_SALES.read_batches(store, PARKED_SALES.batch_ids(store))
        parked_with_ids = with_dimension_ids(
            parked.drop(*_ID_COLUMNS), load_id_lookups(store)
        )
        matched = materialize(parked_with_ids.dropna(subset=_ID_COLUMNS))
        if matched.isEmpty():
            return {}
        release_batch_ids = [
            batch for batch in MATCHED_SALES.batch_ids(store) if batch < 0
        ]
        inserts = matched.join(
            MATCHED_SALES.read_batches(store, release_batch_ids),
            "message_id",
            "left_anti",
        )
        store.append(
            MATCHED_SALES.by_batch(),
            inserts.withColumn(BATCH_ID_COLUMN, F.lit(-release_id)),
        )
        return {
            parked_table: parked.join(
                matched.select("message_id"), "message_id", "left_anti"
            )
        }

    parked_table = PARKED_SALES.by_batch()
    rewrite_tables(store, "release", [parked_table], release_matched_sales)


def read_fact_with_release(store: Store) -> DataFrame:
    """Read the streaming fact table with each sale's ``release_round`` (0 if never parked)."""
    sales = MATCHED_SALES.read_batches(store, MATCHED_SALES.batch_ids(store))
    return sales.withColumn(
        "release_round", F.expr(f"int(greatest(-{BATCH_ID_COLUMN}, 0))")
    ).drop(BATCH_ID_COLUMN)

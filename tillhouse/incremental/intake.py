"""Split a feed delivery into staged and quarantined messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.session import tuned_for_wide_rows
from tillhouse.sources import feed
from tillhouse.store import Store, Table

FEED_STAGING = Table("feed", "stg_feed", feed.STAGED_MESSAGE_COLUMNS)
FEED_QUARANTINE = Table("feed", "quarantine", feed.QUARANTINE_COLUMNS)

_TRANSFORMS_BY_TABLE = {
    FEED_STAGING: feed.staged_messages,
    FEED_QUARANTINE: feed.quarantined_messages,
}


def ingest_delivery(store: Store, delivery: DataFrame) -> DataFrame:
    """Append parsed valid messages to staging and raw invalid messages to the quarantine table.

    Invalid values never fail the job. Returns the status of each message in the delivery.
    """

    def append_messages(table: Table) -> None:
        messages = _TRANSFORMS_BY_TABLE[table](delivery)
        if store.exists(table):
            messages = filter_new_messages(store.read(table), messages, delivery)
        store.append(table, messages)

    with tuned_for_wide_rows(store.spark):
        map_concurrently(store.spark, append_messages, _TRANSFORMS_BY_TABLE)

    outcomes = (
        feed.with_validation_errors(delivery)
        .groupBy("message_id", *feed.ERROR_COLUMNS)
        .count()
    )
    return outcomes.selectExpr(
        "message_id",
        "count AS deliveries",
        "IF(fault_count = 0, 'loaded', 'quarantined') AS status",
        *feed.ERROR_COLUMNS,
    )


def filter_new_messages(
    existing: DataFrame, messages: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Filter already deduplicated ``messages`` to those whose ``message_id`` isn't in ``existing``.

    Only the id range of ``delivery`` is scanned, so Parquet min/max statistics can skip old files.
    """
    [(min_id, max_id)] = delivery.agg(
        F.min("message_id"), F.max("message_id")
    ).collect()
    existing_ids = existing.filter(F.col("message_id").between(min_id, max_id)).select(
        "message_id"
    )
    return messages.join(existing_ids, "message_id", "left_anti")

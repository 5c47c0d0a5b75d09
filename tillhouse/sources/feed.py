"""The point-of-sale feed: unvalidated all-string sales with at-least-once delivery.

A message is valid if no mandatory field is null and all its numbers and dates are well-formed and
fit the types of the typed source. A redelivered message is an exact duplicate of the original row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import convert
from tillhouse.scratch import materialize
from tillhouse.sources.columns import SALE_COLUMNS, STAGING_COLUMNS, TEXT_COLUMNS
from tillhouse.sources.faults import text_sale_errors_sql
from tillhouse.sources.sales import conversion_exprs
from tillhouse.store import to_ddl

ENVELOPE_COLUMNS = {"message_id": "bigint", "sent_at": "timestamp"}
FEED_COLUMNS = {**ENVELOPE_COLUMNS, **TEXT_COLUMNS}
STAGED_MESSAGE_COLUMNS = {**ENVELOPE_COLUMNS, **STAGING_COLUMNS}
ERROR_COLUMNS = {
    "fault_count": "int",
    "first_column": "string",
    "first_fault": "string",
}
QUARANTINE_COLUMNS = {**FEED_COLUMNS, **ERROR_COLUMNS}
# Sort key that orders messages from oldest to newest.
MESSAGE_ORDER = ("sent_at", "message_id")

_IS_VALID_COLUMN = "_is_valid"


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read raw messages from a Parquet file or directory."""
    return spark.read.schema(to_ddl(FEED_COLUMNS)).parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from ``shop_feed.parquet`` in ``data_dir``."""
    return read_delivery(spark, f"{data_dir}/shop_feed.parquet")


def is_valid() -> Column:
    """Return a non-null boolean column that is true if a raw message passes validation."""
    return F.expr(f"size({text_sale_errors_sql()}) = 0")


def validate_delivery(delivery: DataFrame) -> DataFrame:
    """Add a validity flag to a raw batch and materialize it, so it is read and validated once."""
    return materialize(delivery.withColumn(_IS_VALID_COLUMN, is_valid()))


def with_validation_errors(messages: DataFrame) -> DataFrame:
    """Add ``fault_count``, plus the first invalid column and its error (null for valid rows)."""
    return messages.selectExpr("*", f"{text_sale_errors_sql()} AS faults").selectExpr(
        "* EXCEPT (faults)",
        "size(faults) AS fault_count",
        "get(faults, 0).column_name AS first_column",
        "get(faults, 0).fault AS first_fault",
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ``message_id`` from a batch or streaming DataFrame.

    Streams deliberately use no watermark: a duplicate may arrive weeks late and must still be
    detected. The state store holds only IDs.
    """
    if not messages.isStreaming:
        # distinct() uses hash aggregation, whereas deduplicating by ID would require a sort.
        return messages.distinct()
    # Streaming deduplication drops nothing before the shuffle. Deduplicate per input partition
    # first, so that a heavily duplicated message doesn't skew a single task.
    with_partition_id = messages.withColumn("_origin", F.spark_partition_id())
    partially_deduped = with_partition_id.dropDuplicates(
        ["message_id", "_origin"]
    ).drop("_origin")
    return partially_deduped.dropDuplicates(["message_id"])


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse valid rows into typed sales with ``message_id`` and ``sent_at``, keeping duplicates."""
    return _cast_sale_columns(_filter_by_validity(feed, True), SALE_COLUMNS)


def get_unique_valid_sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid sales with ``message_id`` and the given typed columns."""
    return deduplicate_messages(
        parse_valid_messages(feed).select("message_id", *columns)
    )


def staged_messages(feed: DataFrame) -> DataFrame:
    """Return deduplicated valid messages with all columns, cast to the staging table's types."""
    return _cast_sale_columns(
        deduplicate_messages(_filter_by_validity(feed, True)), STAGING_COLUMNS
    )


def quarantined_messages(feed: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their raw values and validation errors."""
    return with_validation_errors(
        deduplicate_messages(_filter_by_validity(feed, False))
    )


def _filter_by_validity(feed: DataFrame, keep_valid: bool) -> DataFrame:
    is_valid_col = (
        F.col(_IS_VALID_COLUMN) if _IS_VALID_COLUMN in feed.columns else is_valid()
    )
    return feed.filter(is_valid_col if keep_valid else ~is_valid_col).drop(
        _IS_VALID_COLUMN
    )


def _cast_sale_columns(
    valid_messages: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    return valid_messages.selectExpr(
        *ENVELOPE_COLUMNS, *conversion_exprs(columns, parse=convert)
    )

"""Run streaming queries, checkpointing each in the same store as its target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import WIDE_ROW_SETTINGS, session_settings, get_unset_defaults
from tillhouse.store import Store, Table

# State never expires, so use RocksDB to keep it on disk instead of on the executor heap. Changelog
# checkpointing uploads only each batch's changes. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
POLL_SECONDS = 5

# A stream copies the session config at startup, so only one may start at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a stream.

    With an ``interval`` such as '1 minute', the stream runs until stopped; without one, it
    processes the available data and terminates. ``state_partitions`` defaults to the session's
    shuffle partition count and cannot be changed after the stream's first run.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def file_source(self) -> dict[str, str]:
        """Return file source options, overriding the default that skips files over a week old."""
        return {"maxFilesPerTrigger": str(self.files_per_batch), "maxFileAge": "36500d"}


DEFAULT_OPTIONS = StreamOptions()


def start(
    store: Store,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query that writes to ``table``.

    After a failure, Spark replays the uncommitted batch with the same id, so ``write_batch`` must
    be idempotent and overwrite the output of any earlier attempt.
    """
    spark = store.spark
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{store.root}/checkpoints/{table.area}/{table.name}"
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    with _START_LOCK, session_settings(spark, _stream_settings(spark, options)):
        return writer.foreachBatch(write_batch).start(
            checkpointLocation=checkpoint_path
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _stream_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    settings = get_unset_defaults(spark, {**STATE_SETTINGS, **WIDE_ROW_SETTINGS})
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings

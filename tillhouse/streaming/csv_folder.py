"""Watch a directory and load each all-string CSV file exactly once, as it arrives."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import csv_text
from tillhouse.sources.csv_loads import TEXT_LOAD, log_load_result
from tillhouse.sources.csv_records import read_records
from tillhouse.store import Store
from tillhouse.streaming.runner import DEFAULT_OPTIONS, StreamOptions, start
from tillhouse.streaming.sinks import AppendSink, live_table

TEXT_ROWS = AppendSink(live_table(TEXT_LOAD.table.name, TEXT_LOAD.table.columns))
TEXT_FILES = AppendSink(
    live_table(TEXT_LOAD.file_list.name, TEXT_LOAD.file_list.columns)
)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_text_load(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Append rows from valid files to ``TEXT_ROWS`` and all validation results to ``TEXT_FILES``.

    Files must be added to the directory atomically, for example by renaming. The stream carries
    only file paths, at most ``files_per_batch`` per micro-batch; the batch reader loads the files.
    """
    reader = store.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    path_stream = reader.options(**options.file_source()).load(folder).select("path")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark lists a batch's files again for each glob-like file name, so deduplicate the paths.
        paths = [_escape_glob(row.path) for row in batch.distinct().collect()]
        if not paths:
            return
        records = read_records(batch.sparkSession, paths)
        TEXT_FILES.write(store, csv_text.inspect_files(records), batch_id)
        files = TEXT_FILES.read_batch(store, batch_id)
        log_load_result(TEXT_ROWS.table, files)
        TEXT_ROWS.write(store, csv_text.accepted_rows(records, files), batch_id)

    return start(store, TEXT_ROWS.table, path_stream, write_batch, options)


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark would read as a glob pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)

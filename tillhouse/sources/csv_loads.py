"""Load CSV directories into the two source tables. An invalid file is rejected in its entirety."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.stacking import union_with_labels
from tillhouse.session import tuned_for_wide_rows
from tillhouse.sources import csv_text, csv_typed
from tillhouse.sources.columns import MANDATORY_COLUMNS, SALE_COLUMNS, TEXT_COLUMNS
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.sales import Sources
from tillhouse.store import Store, Table

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 1000
# Limits logging only; the stored file list always includes every rejected file.
MAX_LOGGED_REJECTIONS = 20

FILE_LIST_COLUMNS = {
    "file_name": "string",
    "record_count": "bigint",
    "refusal": "string",
}

SOURCE_TYPED = Table(
    "sources",
    "source_typed",
    {"file_name": "string", **SALE_COLUMNS},
    required=MANDATORY_COLUMNS,
)
SOURCE_TEXT = Table("sources", "source_text", {"file_name": "string", **TEXT_COLUMNS})
TYPED_FILES = Table("sources", "typed_files", FILE_LIST_COLUMNS)
TEXT_FILES = Table(
    "sources", "text_files", {**FILE_LIST_COLUMNS, "field_positions": "array<int>"}
)


@dataclass(frozen=True)
class CsvLoad:
    """Load definition for one source: its target tables and its validation and parsing rules."""

    source: str
    table: Table
    file_list: Table
    inspect_files: Callable[[DataFrame], DataFrame]
    accepted_rows: Callable[[DataFrame, DataFrame], DataFrame]

    def run(self, store: Store, input_dir: str) -> DataFrame:
        """Overwrite the source table with the rows from valid files and return the stored table.

        Files are read twice, first to validate and then to load, so no row is written before its
        file passes validation. The file list records the reason for each rejection.
        """
        records = read_records(store.spark, input_dir)
        files = store.replace(self.file_list, self.inspect_files(records))
        log_load_result(self.table, files)
        with tuned_for_wide_rows(store.spark):
            return store.replace(self.table, self.accepted_rows(records, files))


TYPED_LOAD = CsvLoad(
    "typed", SOURCE_TYPED, TYPED_FILES, csv_typed.inspect_files, csv_typed.accepted_rows
)
TEXT_LOAD = CsvLoad(
    "text", SOURCE_TEXT, TEXT_FILES, csv_text.inspect_files, csv_text.accepted_rows
)
LOADS = (TYPED_LOAD, TEXT_LOAD)


def load_sources(store: Store, typed_dir: str, text_dir: str) -> Sources:
    """Run both loads concurrently and return the loaded tables."""
    input_dirs = {"typed": typed_dir, "text": text_dir}
    with tuned_for_wide_rows(store.spark):
        map_concurrently(
            store.spark, lambda load: load.run(store, input_dirs[load.source]), LOADS
        )
    return stored_sources(store)


def stored_sources(store: Store) -> Sources:
    """Read the previously loaded source tables from ``store``."""
    return Sources(typed=store.read(SOURCE_TYPED), text=store.read(SOURCE_TEXT))


def log_load_result(table: Table, files: DataFrame) -> None:
    """Log the row and file counts for ``table``, and warn about the first rejected files."""
    [(row_count, accepted, rejected)] = files.selectExpr(
        "sum(IF(refusal IS NULL, record_count, 0))",
        "count_if(refusal IS NULL)",
        "count(refusal)",
    ).collect()
    log.info(
        "%s: %d rows from %d files, %d refused",
        table.name,
        row_count or 0,
        accepted,
        rejected,
    )
    if rejected:
        rejections = files.filter("refusal IS NOT NULL").select("file_name", "refusal")
        for file_name, reason in rejections.orderBy("file_name").take(
            MAX_LOGGED_REJECTIONS
        ):
            log.warning("%s: refused %s (%s)", table.name, file_name, reason)


def validate_files(records_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-file validation results for the 'typed' and 'text' records, without loading."""
    files = {
        load.source: load.inspect_files(records_by_source[load.source])
        for load in LOADS
    }
    return union_with_labels("source", files).select("source", *FILE_LIST_COLUMNS)


def reconcile_load_counts(
    store: Store,
    manifests: Mapping[str, DataFrame] | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Compare sent, loaded and expected record counts, per file and in total per source.

    ``manifests`` optionally maps 'typed' and 'text' to the sender's ``record_count`` per
    ``file_name``; otherwise sent counts come from the stored file lists. Loaded rows are counted in
    the stored source tables. A mismatch is reported as ``ok = false`` and doesn't fail the job.
    Each source's total row has a null ``file_name``.
    """
    counts = {}
    for load in LOADS:
        manifest = manifests[load.source] if manifests else store.read(load.file_list)
        sent = manifest.selectExpr("file_name", "record_count", "0 AS loaded_count")
        counts[load.source] = sent.union(
            store.read(load.table).selectExpr("file_name", "0", "1")
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("record_count", "loaded_count")]
    file_counts = (
        union_with_labels("source", counts)
        .groupBy("source", "file_name")
        .agg(*sum_exprs)
    )
    return (
        file_counts.groupingSets(
            [["source", "file_name"], ["source"]], "source", "file_name"
        )
        .agg(*sum_exprs, (F.count("*") * records_per_file).alias("expected_count"))
        .withColumn("ok", F.col("loaded_count") == F.col("expected_count"))
    )

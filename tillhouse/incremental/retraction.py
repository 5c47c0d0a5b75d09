"""Retract duplicate sales loaded from CSV files that were resent under a different name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.fact import FACT_WITH_MESSAGES
from tillhouse.incremental.rewrite import TableVersions, rewrite_tables, read_or_empty
from tillhouse.operators.lookup import Lookup, join_lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.stacking import union_with_labels
from tillhouse.plans.rebuild import build_reports, get_warehouse_run_id
from tillhouse.scratch import materialize
from tillhouse.sources.csv_loads import LOADS
from tillhouse.sources.sales import Sources
from tillhouse.store import Store, Table
from tillhouse.warehouse.fact import (
    FACT_INPUT_COLUMNS,
    SALE_SORT_COLUMNS,
    load_id_lookups,
    with_dimension_ids,
)
from tillhouse.warehouse.staging import STAGING

RESENT_FILES = Table(
    "sources",
    "resent_files",
    {
        "source": "string",
        "file_name": "string",
        "copy_of": "string",
        "sales_removed": "bigint",
    },
)
_TABLES = (RESENT_FILES, *(load.table for load in LOADS), STAGING, FACT_WITH_MESSAGES)


def retract_resent_files(store: Store, sent: Mapping[str, DataFrame]) -> None:
    """Delete one sale per record loaded from a resent file, then rebuild the reports.

    ``sent`` maps the 'typed' and 'text' sources to their records. Among identical sales, those with
    the highest ids are deleted. Remaining ids and dimensions are unchanged. The files are logged in
    ``RESENT_FILES``. The retraction is idempotent.
    """
    rewrite_tables(
        store, "retraction", _TABLES, partial(_build_retracted_tables, store, sent)
    )
    build_reports(store)


def find_resent_files(records: DataFrame) -> DataFrame:
    """Return each duplicate ``file_name`` with ``copy_of``, the lowest name with the same content.

    Files are compared by a 240-bit fingerprint built from the SHA-256 of each numbered record, so
    a file's records never have to be collected in one place.
    """
    hashed = records.withColumn(
        "sha", F.expr("sha2(concat(record_no, ':', record_text), 256)")
    )
    xor_exprs = [
        f"bit_xor(bigint(conv(substr(sha, {pos}, 15), 16, 10)))"
        for pos in range(1, 61, 15)
    ]
    fingerprint = F.expr(f"concat_ws(' ', count(*), {', '.join(xor_exprs)}) AS content")
    files = materialize(hashed.groupBy("file_name").agg(fingerprint))
    originals = materialize(
        files.groupBy("content").agg(F.min("file_name").alias("copy_of"))
    )
    return (
        join_lookup(files, originals, ["content"])
        .filter("file_name != copy_of")
        .drop("content")
    )


def _build_retracted_tables(
    store: Store, sent: Mapping[str, DataFrame]
) -> TableVersions:
    get_warehouse_run_id(store)
    versions = {}
    removed_by_source = {}
    files_by_source = {}
    for load in LOADS:
        resent = materialize(find_resent_files(sent[load.source]))
        resent_lookup = Lookup(resent.select("file_name"), ["file_name"])
        loaded = store.read(load.table)
        versions[load.table] = resent_lookup.join(loaded, "left_anti")
        removed_by_source[load.source] = materialize(
            resent_lookup.join(loaded, "left_semi")
        )
        counts = removed_by_source[load.source].groupBy("file_name").count()
        files_by_source[load.source] = resent.join(counts, "file_name", "left").fillna(
            0
        )
    retracted = Sources(**removed_by_source)
    if retracted.sales().isEmpty() and store.exists(RESENT_FILES):
        return {}
    resent_log = read_or_empty(store, RESENT_FILES).union(
        union_with_labels("source", files_by_source)
    )
    max_removed = F.max("sales_removed").alias("sales_removed")
    return versions | {
        RESENT_FILES: resent_log.groupBy("source", "file_name", "copy_of").agg(
            max_removed
        ),
        STAGING: store.read(STAGING).exceptAll(STAGING.conform(retracted.staged())),
        FACT_WITH_MESSAGES: _exclude_sales_from_fact(store, retracted.sales()),
    }


def _exclude_sales_from_fact(store: Store, sales: DataFrame) -> DataFrame:
    fact = store.read(FACT_WITH_MESSAGES)
    sales_with_ids = with_dimension_ids(
        sales.select(*FACT_INPUT_COLUMNS), load_id_lookups(store)
    )
    delete_counts = materialize(sales_with_ids.groupBy(*SALE_SORT_COLUMNS).count())
    if not delete_counts.filter("customer_id IS NULL").isEmpty():
        raise ValueError(
            "resent sales name merged customers; rebuild, and retract before merging"
        )
    matched = join_lookup(
        fact.filter("message_id IS NULL"), delete_counts, SALE_SORT_COLUMNS
    )
    ranked = with_running_totals(
        matched, [F.desc("sale_id")], {"rows": "1"}, within=SALE_SORT_COLUMNS
    )
    ids_to_delete = materialize(
        ranked.filter("running_rows <= count").select("sale_id")
    )
    return join_lookup(fact, ids_to_delete, ["sale_id"], "left_anti")

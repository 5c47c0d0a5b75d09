"""Load, rebuild, update, check and query a sales warehouse from the command line."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.changes import diff_reports
from tillhouse.audits.reconciliation import reconcile
from tillhouse.catalog import QUERIES
from tillhouse.incremental.delivery import apply_delivery
from tillhouse.incremental.intake import FEED_QUARANTINE, FEED_STAGING
from tillhouse.incremental.merge import MERGED_CUSTOMERS, merge_customers
from tillhouse.incremental.refresh import refresh
from tillhouse.incremental.retraction import RESENT_FILES, retract_resent_files
from tillhouse.incremental.trend import MONTHLY_TREND
from tillhouse.marts.catalog import REPORT_TABLES
from tillhouse.plans import publish, rebuild, summaries
from tillhouse.session import build_session
from tillhouse.sources import csv_loads
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.database import Database, SourceTable, database_sources
from tillhouse.sources.feed import read_delivery
from tillhouse.sources.sales import Sources, read_sources
from tillhouse.store import Store
from tillhouse.streaming import csv_folder, feed
from tillhouse.streaming.release import reprocess_parked_sales
from tillhouse.streaming.runner import DEFAULT_OPTIONS, StreamOptions, await_all
from tillhouse.warehouse.export import WIDE_SALES, export_from_warehouse

STREAMS = {
    "csv": [csv_folder.start_text_load],
    "staging": [feed.start_staging, feed.start_quarantine],
    "fact": [feed.start_fact_lookup],
    "products": [feed.start_products],
    "trend": [feed.start_monthly_trend],
    "top-products": [feed.start_top_products],
    "customers": [feed.start_customer_checks],
    "monitor": [feed.start_monitor],
}
SQL_TABLES = (
    *summaries.LOADED_AND_REBUILT_TABLES,
    csv_loads.TYPED_FILES,
    csv_loads.TEXT_FILES,
    FEED_STAGING,
    FEED_QUARANTINE,
    MERGED_CUSTOMERS,
    RESENT_FILES,
    MONTHLY_TREND,
    WIDE_SALES,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in arguments.conf)
    result_df = arguments.run(build_session(arguments.master, spark_conf), arguments)
    if result_df is not None:
        result_df.show(arguments.rows, truncate=False)


def _load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load both CSV directories into the source tables and reconcile the row counts."""
    store = Store(spark, arguments.store)
    csv_loads.load_sources(store, arguments.typed_folder, arguments.text_folder)
    counts_df = csv_loads.reconcile_load_counts(
        store, records_per_file=arguments.records_per_file
    )
    return counts_df.orderBy("ok", "source", "file_name")


def _rebuild(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Rebuild and overwrite the warehouse and report tables."""
    store = Store(spark, arguments.store)
    if arguments.csv:
        rebuild.rebuild_from_files(store, *arguments.csv, arguments.run_id)
    else:
        rebuild.rebuild(store, _resolve_sources(store, arguments), arguments.run_id)
    return summaries.table_summary(store)


def _reports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Rebuild the report tables from the stored warehouse."""
    store = Store(spark, arguments.store)
    rebuild.build_reports(store)
    return summaries.section_summary(store.read).orderBy("table_name", "report_section")


def _reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Compare the totals of a rebuild with its sources; exit with an error if any differ."""
    store = Store(spark, arguments.store)
    layers = reconcile(store, _resolve_sources(store, arguments).sales()).collect()
    for layer in layers:
        print(
            f"{layer.layer:32} gap {layer.revenue_gap:>14} {'ok' if layer.ok else 'MISMATCH'}"
        )
    if not all(layer.ok for layer in layers):
        raise SystemExit("the stored tables don't agree with the sources")


def _compare(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Count the report rows that differ from those of an earlier store."""
    diff_df = diff_reports(
        Store(spark, arguments.earlier_store), Store(spark, arguments.store)
    )
    return diff_df.orderBy("table_name", "report_section")


def _export(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export the fact table joined to its dimensions, partitioned by month."""
    return export_from_warehouse(Store(spark, arguments.store))


def _publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Overwrite the report tables in a relational database."""
    database = Database(**json.loads(arguments.database.read_text("utf-8")))
    tables = summaries.REBUILT_TABLES if arguments.with_warehouse else REPORT_TABLES
    publish.publish_tables(
        Store(spark, arguments.store), database, arguments.schema, tables
    )
    return publish.published_summary(spark, database, arguments.schema)


def _deliver(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Apply a point-of-sale feed delivery to the warehouse, preserving all existing ids."""
    delivery_df = read_delivery(spark, arguments.delivery)
    status_df = apply_delivery(Store(spark, arguments.store), delivery_df)
    counts_df = status_df.groupBy("status", "first_column", "first_fault").count()
    return counts_df.orderBy("count", ascending=False)


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally refresh the reports from a delivery, matching the results of a full rebuild."""
    refresh(Store(spark, arguments.store), read_delivery(spark, arguments.delivery))


def _retract(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Remove the duplicate sales from CSV files that were reloaded under another name."""
    store = Store(spark, arguments.store)
    source_dirs = {"typed": arguments.typed_folder, "text": arguments.text_folder}
    retract_resent_files(
        store,
        {source: read_records(spark, path) for source, path in source_dirs.items()},
    )
    return store.read(RESENT_FILES)


def _merge(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Merge duplicate customer records that refer to the same person."""
    store = Store(spark, arguments.store)
    merge_customers(store)
    return store.read(MERGED_CUSTOMERS)


def _release(spark: SparkSession, arguments: Namespace) -> None:
    """Move parked sales whose dimension members now exist into the streaming fact table."""
    reprocess_parked_sales(Store(spark, arguments.store), arguments.number)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Start or resume a stream over the files that arrive in a directory."""
    store = Store(spark, arguments.store)
    options = StreamOptions(arguments.files_per_batch, arguments.interval)
    await_all(
        [
            start_query(store, arguments.folder, options)
            for start_query in STREAMS[arguments.stream]
        ]
    )


def _sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, such as dwh.fact_sales or a stream's live_products."""
    store = Store(spark, arguments.store)
    publish.register_views(store, SQL_TABLES)
    for sink in (*feed.SINKS, csv_folder.TEXT_ROWS, csv_folder.TEXT_FILES):
        if store.exists(sink.table):
            sink.read(store).createOrReplaceTempView(
                f"{sink.table.area}_{sink.table.name}"
            )
    return spark.sql(arguments.statement)


def _query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a named query over a directory of Parquet sources."""
    result_df = QUERIES[arguments.name](spark, arguments.data_dir)
    if not arguments.output:
        return result_df
    result_df.write.parquet(arguments.output)
    return spark.read.parquet(arguments.output)


def _resolve_sources(store: Store, arguments: Namespace) -> Sources:
    """Return the sources selected by the CLI options, defaulting to those written by ``load``."""
    if arguments.parquet:
        return read_sources(store.spark, arguments.parquet)
    if not arguments.databases:
        return csv_loads.stored_sources(store)
    tables = {
        source: SourceTable(
            Database(**config["database"]), config["table"], config.get("split_by")
        )
        for source, config in json.loads(arguments.databases.read_text("utf-8")).items()
    }
    return database_sources(store.spark, **tables)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, with_store: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if with_store:
            subparser.add_argument("store", help="root folder of the stored tables")
        return subparser

    subparser = add_command("load", _load)
    subparser.add_argument("typed_folder")
    subparser.add_argument("text_folder")
    subparser.add_argument(
        "--records-per-file", type=int, default=csv_loads.RECORDS_PER_FILE
    )

    subparser = add_command("rebuild", _rebuild)
    _add_source_options(subparser, with_csv=True)
    subparser.add_argument("--run-id", help="give the id of a stopped run to resume it")

    add_command("reports", _reports)
    _add_source_options(add_command("reconcile", _reconcile), with_csv=False)
    add_command("compare", _compare).add_argument("earlier_store")
    add_command("export", _export)

    subparser = add_command("publish", _publish)
    subparser.add_argument(
        "database", type=Path, help="JSON file with the connection settings"
    )
    subparser.add_argument("--schema", help="database schema to write into")
    subparser.add_argument(
        "--with-warehouse", action="store_true", help="publish its tables too"
    )

    add_command("deliver", _deliver).add_argument(
        "delivery", help="Parquet file or folder of messages"
    )
    add_command("refresh", _refresh).add_argument(
        "delivery", help="Parquet file or folder of messages"
    )
    add_command("merge-customers", _merge)
    add_command("release", _release).add_argument(
        "number", type=int, help="of this release, from 1"
    )

    subparser = add_command("retract", _retract)
    subparser.add_argument("typed_folder")
    subparser.add_argument("text_folder")

    subparser = add_command("stream", _stream)
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, end when caught up"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_OPTIONS.files_per_batch
    )

    add_command("sql", _sql).add_argument("statement")

    subparser = add_command("query", _query, with_store=False)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_source_options(parser: ArgumentParser, with_csv: bool) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--parquet", metavar="DATA_DIR", help="folder with both Parquet sources"
    )
    source_group.add_argument(
        "--databases", type=Path, help="JSON file that names both source tables"
    )
    if with_csv:
        source_group.add_argument(
            "--csv", nargs=2, metavar=("TYPED_FOLDER", "TEXT_FOLDER")
        )

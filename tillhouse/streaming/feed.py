"""Streaming jobs that read the point-of-sale feed from a directory of Parquet files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date, utc_hour
from tillhouse.functions.money import MONEY_TYPE, money_average
from tillhouse.functions.parsing import parse_or_null
from tillhouse.marts import periods
from tillhouse.marts.products import TOP_PRODUCTS
from tillhouse.operators.members import latest_per_key
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.stacking import union_with_labels
from tillhouse.scratch import cached
from tillhouse.sources import feed
from tillhouse.store import Store, to_ddl
from tillhouse.streaming.runner import DEFAULT_OPTIONS, StreamOptions, start
from tillhouse.streaming.sinks import AppendSink, SnapshotSink, UpsertSink, live_table
from tillhouse.warehouse.fact import (
    FACT,
    FACT_DIMENSIONS,
    FACT_INPUT_COLUMNS,
    load_id_lookups,
    with_dimension_ids,
)

_SALE_COLUMNS = {
    "message_id": "bigint",
    **{name: dtype for name, dtype in FACT.columns.items() if name != "sale_id"},
}
_KEY_COLUMNS = {dimension.key[0]: "string" for dimension in FACT_DIMENSIONS}

STAGING = AppendSink(live_table("stg_feed", feed.STAGED_MESSAGE_COLUMNS))
QUARANTINE = AppendSink(live_table("quarantine", feed.QUARANTINE_COLUMNS))
MATCHED_SALES = AppendSink(live_table("fact_sales", _SALE_COLUMNS))
# Parked sales keep their natural keys so they can be matched to late-arriving dimension rows.
PARKED_SALES = AppendSink(live_table("parked_sales", {**_SALE_COLUMNS, **_KEY_COLUMNS}))
PRODUCTS = UpsertSink(
    live_table(
        "products",
        {
            "product_name": "string",
            "product_category": "string",
            "product_brand": "string",
            "product_price": MONEY_TYPE,
            "supplier_name": "string",
            **feed.ENVELOPE_COLUMNS,
        },
    ),
    key=("product_name",),
)
MONTHLY_TREND = UpsertSink(
    live_table("monthly_trend", periods.TREND_COLUMNS), key=periods.MONTH_KEY
)
CUSTOMER_CHECKS = UpsertSink(
    live_table(
        "customer_checks",
        {
            "customer_email": "string",
            "total_revenue": MONEY_TYPE,
            "order_count": "bigint",
            "avg_check": MONEY_TYPE,
            "last_sale_date": "date",
        },
    ),
    key=("customer_email",),
)
FEED_MONITOR = UpsertSink(
    live_table(
        "feed_monitor",
        {
            "hour_start": "timestamp",
            "deliveries": "bigint",
            "messages": "bigint",
            "rejected": "bigint",
            "late_sales": "bigint",
        },
    ),
    key=("hour_start",),
)
_UNITS_SOLD = {
    "product_name": "string",
    "total_quantity": "bigint",
    "revenue": MONEY_TYPE,
}
PRODUCT_TOTALS = UpsertSink(
    live_table("product_totals", _UNITS_SOLD), key=("product_name",)
)
BEST_SELLERS = SnapshotSink(
    live_table("top_products", {"rank_in_section": "int", **_UNITS_SOLD})
)
SINKS = (
    STAGING,
    QUARANTINE,
    MATCHED_SALES,
    PARKED_SALES,
    PRODUCTS,
    MONTHLY_TREND,
    PRODUCT_TOTALS,
    BEST_SELLERS,
    CUSTOMER_CHECKS,
    FEED_MONITOR,
)


def start_staging(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Parse and deduplicate valid messages and append them to ``STAGING``.

    Run ``start_quarantine`` alongside it to capture invalid messages. Separate streams can each
    write directly, whereas a single stream would have to cache every batch to write both tables.
    """
    messages = feed.staged_messages(_read_delivery_stream(store, folder, options))
    return start(store, STAGING.table, messages, partial(STAGING.write, store), options)


def start_quarantine(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Append deduplicated invalid messages to ``QUARANTINE``, unparsed, with their first error."""
    messages = feed.quarantined_messages(_read_delivery_stream(store, folder, options))
    return start(
        store, QUARANTINE.table, messages, partial(QUARANTINE.write, store), options
    )


def start_fact_lookup(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Look up each sale's surrogate keys in the stored dimensions without modifying them.

    Sales go to ``MATCHED_SALES``, or to ``PARKED_SALES`` if any lookup has no match. Dimensions
    are loaded when the stream starts, so stop it while they are rebuilt.
    """
    sales = feed.get_unique_valid_sales(
        _read_delivery_stream(store, folder, options), *FACT_INPUT_COLUMNS
    )
    is_matched = " AND ".join(
        f"{dimension.id_column} IS NOT NULL" for dimension in FACT_DIMENSIONS
    )
    lookups = load_id_lookups(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_lookups = [lookup.narrowed_to(batch_df) for lookup in lookups]
            with cached(with_dimension_ids(batch_df, batch_lookups)) as rows:
                MATCHED_SALES.write(store, rows.filter(is_matched), batch_id)
                PARKED_SALES.write(store, rows.filter(f"NOT ({is_matched})"), batch_id)

    return start(store, MATCHED_SALES.table, sales, write_batch, options)


def read_fact_lookup_output(store: Store) -> DataFrame:
    """Union the matched and parked output of ``start_fact_lookup``, with a ``parked`` flag."""
    matched = MATCHED_SALES.read(store).selectExpr(*_SALE_COLUMNS, "false AS parked")
    return matched.union(PARKED_SALES.read(store).selectExpr(*_SALE_COLUMNS, "true"))


def start_products(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Upsert the latest message per product into ``PRODUCTS``, ignoring stale messages."""
    sales = feed.parse_valid_messages(_read_delivery_stream(store, folder, options))
    latest = latest_per_key(
        sales.select(*PRODUCTS.table.columns), PRODUCTS.key, feed.MESSAGE_ORDER
    )
    return _start_upserts(store, PRODUCTS, latest, options)


def start_monthly_trend(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Upsert aggregates into ``MONTHLY_TREND``. Late sales update the month of their sale date."""
    sales = feed.get_unique_valid_sales(
        _read_delivery_stream(store, folder, options), "sale_date", "sale_total_price"
    )
    trend = periods.monthly_trend(periods.rollup_sales(sales))
    return _start_upserts(store, MONTHLY_TREND, trend, options)


def start_top_products(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Write a new ``BEST_SELLERS`` snapshot after every batch.

    Returns can drop a product from the top N and promote another, so ``PRODUCT_TOTALS`` tracks
    totals for all products. Each batch upserts only the totals that changed.
    """
    deliveries = _read_delivery_stream(store, folder, options)
    sales = feed.get_unique_valid_sales(
        deliveries, "product_name", "sale_quantity", "sale_total_price"
    )
    totals = sales.groupBy("product_name").agg(
        F.sum("sale_quantity").alias("total_quantity"),
        F.sum("sale_total_price").alias("revenue"),
    )

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        PRODUCT_TOTALS.write(store, updated_totals, batch_id)
        BEST_SELLERS.write(store, _update_best_sellers(store, batch_id), batch_id)

    return start(
        store, BEST_SELLERS.table, totals, write_batch, options, output_mode="update"
    )


def start_customer_checks(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Upsert per-customer metrics into ``CUSTOMER_CHECKS``.

    Tracks revenue, order count, average order value and last sale date.
    """
    deliveries = _read_delivery_stream(store, folder, options)
    sales = feed.get_unique_valid_sales(
        deliveries, "customer_email", "sale_date", "sale_total_price"
    )
    customers = sales.groupBy("customer_email").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.max("sale_date").alias("last_sale_date"),
    )
    metrics = customers.withColumn(
        "avg_check", money_average("total_revenue", "order_count")
    )
    return _start_upserts(store, CUSTOMER_CHECKS, metrics, options)


def start_monitor(
    store: Store, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Upsert hourly delivery, message, rejection and late-sale counts into ``FEED_MONITOR``.

    Counts are grouped by the UTC hour of ``sent_at``. A sale is late if its sale date is before
    the day it was sent.
    """
    is_late = F.expr(parse_or_null("sale_date", "date")) < utc_date("sent_at")
    flagged = _read_delivery_stream(store, folder, options).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.row_index",
        "message_id",
        utc_hour("sent_at").alias("hour_start"),
        feed.is_valid().alias("is_valid"),
        is_late.alias("is_late"),
    )
    # Deduplicate because Spark rereads a batch's files for each file name that looks like a glob.
    deliveries = flagged.dropDuplicates(["file", "row_index"]).select("hour_start")
    messages = feed.deduplicate_messages(flagged.drop("file", "row_index"))
    events = union_with_labels("kind", {"delivery": deliveries, "message": messages})
    hourly_counts = events.groupBy("hour_start").agg(
        F.expr("count_if(kind = 'delivery') AS deliveries"),
        F.expr("count_if(kind = 'message') AS messages"),
        F.expr("count_if(NOT is_valid) AS rejected"),
        F.expr("count_if(is_valid AND is_late) AS late_sales"),
    )
    return _start_upserts(store, FEED_MONITOR, hourly_counts, options)


def _update_best_sellers(store: Store, batch_id: int) -> DataFrame:
    """Compute the top N products from the previous top N and the totals updated by this batch.

    All other products rank below the previous cutoff, so a full scan of the totals is needed only
    if returns have pushed the new cutoff below the previous one.
    """

    def rank_products(products: DataFrame) -> DataFrame:
        return rank_top_n(
            products, TOP_PRODUCTS, by="total_quantity", ties="product_name"
        )

    def get_cutoff(top_df: DataFrame) -> list[tuple]:
        sort_keys = sorted(
            (-row.total_quantity, row.product_name) for row in top_df.collect()
        )
        return sort_keys[TOP_PRODUCTS - 1 :]

    previous_batch_ids = [
        batch for batch in BEST_SELLERS.batch_ids(store) if batch < batch_id
    ]
    previous_top = BEST_SELLERS.read_batches(store, previous_batch_ids[-1:]).select(
        *_UNITS_SOLD
    )
    updates = PRODUCT_TOTALS.read_batch(store, batch_id)
    new_top = rank_products(
        previous_top.join(updates, "product_name", "left_anti").union(updates)
    )
    cutoff = get_cutoff(previous_top)
    return (
        rank_products(PRODUCT_TOTALS.read(store))
        if cutoff and get_cutoff(new_top) > cutoff
        else new_top
    )


def _read_delivery_stream(
    store: Store, folder: str, options: StreamOptions
) -> DataFrame:
    reader = store.spark.readStream.schema(to_ddl(feed.FEED_COLUMNS))
    return reader.options(**options.file_source()).parquet(folder)


def _start_upserts(
    store: Store, sink: UpsertSink, rows: DataFrame, options: StreamOptions
) -> StreamingQuery:
    return start(
        store,
        sink.table,
        rows,
        partial(sink.write, store),
        options,
        output_mode="update",
    )

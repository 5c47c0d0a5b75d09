"""Merge duplicate customers so that the customer report counts each person once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import resolve_identities
from tillhouse.incremental.fact import FACT_WITH_MESSAGES
from tillhouse.incremental.members import VERSIONED_CUSTOMERS
from tillhouse.incremental.rewrite import TableVersions, rewrite_tables, read_or_empty
from tillhouse.marts.customers import MART
from tillhouse.marts.totals import WarehouseTotals
from tillhouse.operators.lookup import Lookup, join_lookup
from tillhouse.plans.rebuild import get_warehouse_run_id
from tillhouse.scratch import materialize
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import CUSTOMERS, PETS

MERGED_CUSTOMERS = Table(
    "dwh",
    "merged_customers",
    {"removed_id": "bigint", "removed_email": "string", "customer_id": "bigint"},
)
_TABLES = (MERGED_CUSTOMERS, VERSIONED_CUSTOMERS, PETS.table, FACT_WITH_MESSAGES)


def merge_customers(store: Store) -> None:
    """Merge each identity group, with its sales and pets, into the customer with the lowest email.

    A person's pets are deduplicated by name, keeping the lowest id. Ids are never renumbered, and
    ``MERGED_CUSTOMERS`` maps each removed customer to the surviving one. The merge is idempotent.
    """
    rewrite_tables(store, "merge", _TABLES, partial(_build_merged_tables, store))
    MART.write_from_warehouse(WarehouseTotals(store))


def summarize_customers(store: Store) -> DataFrame:
    """Return each stored customer's email count, pet count and report metrics."""
    customers = store.read(CUSTOMERS.table)
    emails = customers.select("customer_id").union(
        store.read(MERGED_CUSTOMERS)[["customer_id"]]
    )
    pet_counts = (
        store.read(PETS.table)
        .groupBy("customer_id")
        .agg(F.count("*").alias("pet_count"))
    )
    avg_checks = store.read(MART.table).filter(
        "report_section = 'avg_check_per_customer'"
    )
    metric_columns = "total_revenue", "order_count", "avg_check"
    customer_columns = "customer_id", "customer_email", "customer_country"
    return (
        customers.join(emails.groupBy("customer_id").count(), "customer_id")
        .join(pet_counts, "customer_id")
        .join(avg_checks.select("customer_email", *metric_columns), "customer_email")
        .selectExpr(
            *customer_columns, "count AS email_count", "pet_count", *metric_columns
        )
    )


def _build_merged_tables(store: Store) -> TableVersions:
    get_warehouse_run_id(store)
    ids = CUSTOMERS.stored_ids(store)
    identities = resolve_identities(WarehouseTotals(store).flat_sales())
    aliases = identities.filter("customer_email != person_email")
    duplicates = materialize(aliases.join(ids, "customer_email"))
    if duplicates.isEmpty() and store.exists(MERGED_CUSTOMERS):
        return {}
    id_mapping = materialize(
        join_lookup(duplicates, ids.toDF("person_email", "survivor"), ["person_email"])
    )
    survivor_lookup = Lookup(
        id_mapping.select("customer_id", "survivor"), ["customer_id"]
    )

    def remap_customer_ids(df: DataFrame) -> DataFrame:
        joined = survivor_lookup.join(df, "left")
        return joined.withColumn("customer_id", F.coalesce("survivor", "customer_id"))[
            df.columns
        ]

    merge_log = id_mapping.select("customer_id", "customer_email", "survivor")
    if store.finished_by(MERGED_CUSTOMERS) == get_warehouse_run_id(store):
        merge_log = merge_log.union(
            remap_customer_ids(read_or_empty(store, MERGED_CUSTOMERS))
        )
    pets_by_name = remap_customer_ids(store.read(PETS.table)).groupBy(
        "customer_id", "pet_name"
    )
    pets = pets_by_name.agg(F.min(F.struct(*PETS.table.columns)).alias("first")).select(
        "first.*"
    )
    return {
        MERGED_CUSTOMERS: merge_log.toDF(*MERGED_CUSTOMERS.columns),
        VERSIONED_CUSTOMERS: survivor_lookup.join(
            store.read(VERSIONED_CUSTOMERS), "left_anti"
        ),
        PETS.table: pets,
        FACT_WITH_MESSAGES: remap_customer_ids(store.read(FACT_WITH_MESSAGES)),
    }

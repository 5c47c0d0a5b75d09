"""Audit queries over the Parquet tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import (
    changes,
    conflicts,
    plausibility,
    profile,
    reconciliation,
    spellings,
)
from tillhouse.audits.star_proposal import infer_star_schema
from tillhouse.operators.dependencies import scan_functional_dependencies
from tillhouse.plans.rebuild import rebuild
from tillhouse.scratch import materialize
from tillhouse.sources import csv_typed
from tillhouse.sources.columns import NATURAL_KEYS
from tillhouse.sources.csv_loads import validate_files
from tillhouse.sources.csv_records import normalise_records, read_record_table
from tillhouse.sources.feed import read_feed, get_unique_valid_sales
from tillhouse.sources.sales import read_sales, read_sources
from tillhouse.store import open_store


def csv_typed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all layout, not-null and type errors in the typed CSV records."""
    return csv_typed.find_record_errors(_read_raw_records(spark, data_dir, "typed"))


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both CSV loads and report each file's record count and any rejection reason."""
    return validate_files(
        {
            source: _read_raw_records(spark, data_dir, source)
            for source in ("typed", "text")
        }
    )


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, malformed and overflowing values per mandatory column of the sources and feed."""
    sources = read_sources(spark, data_dir)
    return profile.count_constraint_violations(
        {
            "typed": sources.typed,
            "text": sources.text,
            "feed": read_feed(spark, data_dir),
        }
    )


def implausible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per source that violate a business rule, such as being sold after expiry."""
    return plausibility.summarize_implausible_sales(read_sales(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths in all 50 columns of both raw sources."""
    return profile.profile_columns(read_sources(spark, data_dir))


def entity_dependency_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each candidate key functionally determines every other column."""
    staged_df = read_sources(spark, data_dir).staged().drop("source")
    return scan_functional_dependencies(staged_df, keys=[*NATURAL_KEYS.values(), "id"])


def propose_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a fact table, dimensions, natural keys and foreign keys from the denormalized sales."""
    return infer_star_schema(read_sources(spark, data_dir).staged().drop("source"))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members with conflicting values for an attribute that the reports group by."""
    return conflicts.find_attribute_conflicts(read_sales(spark, data_dir))


def reconcile_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and reports, then reconcile each layer's totals with the sources."""
    store = open_store(spark, target)
    sources = read_sources(spark, data_dir)
    rebuild(store, sources)
    return reconciliation.reconcile(store, sources.sales())


def supplier_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that the one-supplier-per-product model shifts between suppliers."""
    return reconciliation.compare_supplier_attribution(read_sales(spark, data_dir))


def similar_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store, supplier and product names that differ only by case, padding or a single edit."""
    return spellings.find_similar_names(read_sales(spark, data_dir))


def _read_raw_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return normalise_records(
        read_record_table(spark, f"{data_dir}/csv_{source}.parquet")
    )

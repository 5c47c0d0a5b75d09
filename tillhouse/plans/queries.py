"""Rebuilds from the Parquet sources in ``data_dir``, each returning a summary of its output.

Tables are written under ``target``, or to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.plans import rebuild
from tillhouse.plans.summaries import section_summary, warehouse_summary
from tillhouse.sources.sales import read_sales, read_sources
from tillhouse.store import open_store


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write staging, dimensions and fact; return row count, max id, orphans and revenue of each."""
    store = open_store(spark, target)
    rebuild.build_warehouse(store, read_sources(spark, data_dir))
    return warehouse_summary(store)


def build_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the warehouse, then its reports; return row count and revenue per report section."""
    store = open_store(spark, target)
    rebuild.build_warehouse(store, read_sources(spark, data_dir))
    rebuild.build_reports(store)
    return section_summary(store.read).drop("max_rank")

"""Approximate queries over the Parquet sources in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sketches.buyers import estimate_buyers, write_buyer_sketches
from tillhouse.sketches.checks import estimate_order_value_quantiles
from tillhouse.sketches.hot_keys import find_heavy_hitters
from tillhouse.sources.columns import NATURAL_KEYS
from tillhouse.sources.sales import read_sales
from tillhouse.store import open_store


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write buyer sketches by month and category, and estimate all subtotals by merging them."""
    store = open_store(spark, target)
    return estimate_buyers(write_buyer_sketches(store, read_sales(spark, data_dir)))


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value by store country and year."""
    return estimate_order_value_quantiles(read_sales(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural key values that appear in at least 1% of sales."""
    return find_heavy_hitters(read_sales(spark, data_dir), list(NATURAL_KEYS.values()))

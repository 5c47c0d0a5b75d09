"""Analytics queries over the Parquet sources in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, periods, products, stores
from tillhouse.sources.sales import read_sales


def time_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue with month-over-month and year-over-year changes."""
    return periods.compare_periods(read_sales(spark, data_dir))


def time_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and assortment effects."""
    return periods.compute_revenue_bridge(read_sales(spark, data_dir))


def time_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal index of each category's revenue by calendar month."""
    return periods.compute_seasonality(read_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue, units and order metrics by year, category and customer country."""
    return periods.build_sales_cube(read_sales(spark, data_dir))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with trailing 28-day and year-to-date totals."""
    return stores.compute_rolling_revenue(read_sales(spark, data_dir))


def store_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, customer counts and share of parent revenue by city, country and overall."""
    return stores.build_geo_rollup(read_sales(spark, data_dir))


def store_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each store."""
    return stores.get_top_products(read_sales(spark, data_dir))


def store_check_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th-percentile order value for each store."""
    return stores.compute_order_value_percentiles(read_sales(spark, data_dir))


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within each store."""
    return stores.rank_sellers(read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 price history for each product."""
    return products.build_price_history(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(read_sales(spark, data_dir))


def category_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and slope of units sold against product rating per category."""
    return products.correlate_ratings_with_units(read_sales(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's returned units, refunds and return rate, with its category's rate."""
    return products.compute_return_rates(read_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that appear in at least five baskets."""
    return products.find_frequent_itemsets(read_sales(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by quintiles of recency, order count and spend."""
    return customers.compute_rfm_segments(read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(read_sales(spark, data_dir))


def pet_type_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct pet counts by pet type and product category."""
    return customers.aggregate_spend_by_pet_type(read_sales(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer emails that belong to the same person."""
    return customers.resolve_identities(read_sales(spark, data_dir))

"""Queries that fit models to the Parquet sources in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.categories import predict_categories
from tillhouse.models.clusters import cluster_customers
from tillhouse.models.forecast import backtest_revenue
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.sources.sales import read_sales


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return cluster_customers(read_sales(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual revenue for the last three months."""
    return backtest_revenue(read_sales(spark, data_dir))


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and description."""
    return predict_categories(read_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 180 days."""
    return recommend_products(read_sales(spark, data_dir))


def customer_repeat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 180 days."""
    return predict_repeat_purchase(read_sales(spark, data_dir))

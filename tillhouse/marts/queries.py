"""Build report tables and individual report sections from the Parquet sources in ``data_dir``.

These queries read the sources directly, so they need no stored warehouse. The ``mart_`` jobs
overwrite their table under ``target``, or in a new directory under ``spark.checkpoint.dir``, and
return the written table. Sections that compare rows with a global aggregate read their rollup
twice, so the rollup is checkpointed to scan the sales only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import periods, quality
from tillhouse.marts.totals import rated_products
from tillhouse.operators.members import aggregate_by_key
from tillhouse.scratch import materialize
from tillhouse.sources.sales import read_sales
from tillhouse.store import open_store


def mart_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the time mart: monthly and yearly trends, and first versus last year revenue."""
    return periods.MART.write_from_sales(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def mart_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the quality mart: rating extremes, most reviewed, rating vs. volume, and quadrants."""
    return quality.MART.write_from_sales(
        open_store(spark, target), read_sales(spark, data_dir)
    )


def time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    return periods.monthly_trend(periods.rollup_sales(read_sales(spark, data_dir)))


def time_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per year."""
    return periods.yearly_trend(periods.rollup_sales(read_sales(spark, data_dir)))


def time_year_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue in the earliest and latest years."""
    return periods.first_against_last_year(
        periods.rollup_sales(read_sales(spark, data_dir))
    )


def quality_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with the highest or lowest mean rating."""
    rollup = rated_products(read_sales(spark, data_dir))
    return quality.rating_extremes(
        materialize(rollup.drop("total_reviews", "total_quantity"))
    )


def quality_top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by review count."""
    return quality.most_reviewed(rated_products(read_sales(spark, data_dir)))


def quality_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between mean rating and units sold across products."""
    rollup = rated_products(read_sales(spark, data_dir), with_category=False)
    return quality.rating_volume_correlation(rollup)


def quality_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a quadrant by rating and units sold."""
    rollup = rated_products(read_sales(spark, data_dir), with_category=False)
    return quality.quadrants(materialize(rollup.drop("total_reviews")))

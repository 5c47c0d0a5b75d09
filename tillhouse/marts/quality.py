"""Product quality: rating extremes, most reviewed products, and rating versus sales volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents
from tillhouse.functions.ratios import exact_quotient, fixed_point_quotient
from tillhouse.functions.statistics import correlation
from tillhouse.marts.mart import Mart, report_table
from tillhouse.marts.totals import WarehouseTotals, rated_products
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.totals import global_aggregate

MOST_REVIEWED_LIMIT = 10
_RATING_HUNDREDTHS = to_cents("rating_total")
# Exceeds the double-precision rounding error of any mean rating.
_TOLERANCE = 1e-6


def rollup_warehouse(totals: WarehouseTotals) -> DataFrame:
    """Return the warehouse's ``rated_products`` rollup. Only staging has ratings and reviews."""
    return totals.products_rated()


def mean_rating() -> Column:
    """Return a product's mean rating, using an exact sum that is independent of summation order."""
    return F.expr(f"CAST({_RATING_HUNDREDTHS} AS double) / (100 * order_count)")


def rating_extremes(products: DataFrame) -> DataFrame:
    """Return all products with the highest or lowest mean rating, labeled highest if both apply."""
    rated = products.withColumn("avg_rating", mean_rating())
    bounds = global_aggregate(rated, F.array(F.min("avg_rating"), F.max("avg_rating")))
    # Prefilter on doubles to the few products near the min or max, then compare exact fractions.
    candidates = rated.filter(
        ~F.col("avg_rating").between(bounds[0] + _TOLERANCE, bounds[1] - _TOLERANCE)
    )
    candidates = candidates.withColumn(
        "mean", exact_quotient(_RATING_HUNDREDTHS, "order_count")
    )
    exact_bounds = global_aggregate(candidates, F.array(F.min("mean"), F.max("mean")))
    kind = "CASE mean WHEN ends[1] THEN 'highest' WHEN ends[0] THEN 'lowest' END || '_avg_rating'"
    return (
        candidates.withColumn("ends", exact_bounds)
        .selectExpr(
            "product_name", "product_category", f"{kind} AS extreme_kind", "avg_rating"
        )
        .filter("extreme_kind IS NOT NULL")
    )


def most_reviewed(products: DataFrame, size: int = MOST_REVIEWED_LIMIT) -> DataFrame:
    """Return the top ``size`` products by review count, summed over their sales."""
    review_counts = products.select("product_name", "product_category", "total_reviews")
    return rank_top_n(review_counts, size, by="total_reviews", ties="product_name")


def rating_volume_correlation(products: DataFrame) -> DataFrame:
    """Return one row correlating products' mean rating and units sold; null if variance is zero."""
    rated = products.withColumn("avg_rating", mean_rating())
    return rated.agg(
        correlation("avg_rating", "total_quantity").alias("corr_rating_vs_units")
    )


def quadrants(products: DataFrame) -> DataFrame:
    """Label each product's rating and volume as high (at least the mean over products) or low."""
    rated = products.withColumn(
        "rating", fixed_point_quotient(_RATING_HUNDREDTHS, "order_count")
    )
    sums = F.expr(
        "struct(count(*) AS products, sum(rating) AS rating, sum(total_quantity) AS units)"
    )
    # Fixed-point ratings are truncated. Add one unit in the last place so exact ties count as high.
    is_high_rating = "(rating + 1) * sums.products > sums.rating"
    is_high_volume = (
        "CAST(total_quantity AS decimal(19,0)) * sums.products >= sums.units"
    )
    bucket = (
        f"concat(IF({is_high_rating}, 'high', 'low'), '_rating_',"
        f" IF({is_high_volume}, 'high', 'low'), '_volume')"
    )
    return rated.withColumn("sums", global_aggregate(rated, sums)).select(
        "product_name",
        mean_rating().alias("avg_rating"),
        F.col("total_quantity").alias("total_units_sold"),
        F.expr(bucket).alias("rating_popularity_bucket"),
    )


MART = Mart(
    report_table(
        "rpt_product_quality",
        rank_in_section="int",
        product_name="string",
        product_category="string",
        extreme_kind="string",
        avg_rating="double",
        total_reviews="bigint",
        total_units_sold="bigint",
        corr_rating_vs_units="double",
        rating_popularity_bucket="string",
    ),
    rated_products,
    rollup_warehouse,
    sections={
        "extreme_avg_rating": rating_extremes,
        "top_by_review_count": most_reviewed,
        "rating_vs_volume_correlation": rating_volume_correlation,
        "rating_popularity_quadrants": quadrants,
    },
    key=("product_name",),
    revenue_column=None,
)

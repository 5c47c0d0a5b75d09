"""Segment customers using k-means on recency, order count and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.scratch import materialize

NUM_CLUSTERS = 5
FEATURE_COLUMNS = ("recency_days", "order_count", "total_revenue")
MAX_ITERATIONS = 40
# Convergence tolerance in standard deviations: fitting stops when no centre moves more than this.
TOLERANCE = 0.005
# Initialisation modes to try in order, in the rare case that a fit produces an empty cluster.
INIT_MODES = ("k-means||", "k-means||", "random", "random", "random", "random")


def cluster_customers(sales: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each customer's RFM metrics and ``cluster``, numbered from 1 by descending spend.

    Features are log-transformed and standardised so that a few very large customers don't dominate
    the clustering.
    """
    customers = compute_rfm_metrics(sales)
    features = customers.withColumn("point", _standardise_features(customers))
    centres = _fit_centres(features, num_clusters)
    distance_exprs = [
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)
        )
        for centre in sorted(centres, key=lambda centre: centre[::-1], reverse=True)
    ]
    return features.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    ).selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances))) AS cluster",
    )


def _standardise_features(customers: DataFrame) -> Column:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    [stats] = customers.agg(
        *[
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        ]
    ).collect()
    return F.array(
        *[
            (x - mean) / stddev if has_variance else F.lit(0.0)
            for x, (mean, stddev, has_variance) in zip(log_features, stats)
        ]
    )


def _fit_centres(features: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by customer count, and return the centres."""
    points = materialize(features.groupBy("point").count())
    sample_points = points.take(num_clusters + 1)
    if len(sample_points) <= num_clusters:
        return [row.point for row in sample_points] or [[0.0] * len(FEATURE_COLUMNS)]

    training = points.select(array_to_vector("point").alias("features"), "count")
    for seed, init_mode in enumerate(INIT_MODES):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            initMode=init_mode,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
        ).fit(training)
        if all(model.summary.clusterSizes):
            break
    return [centre.tolist() for centre in model.clusterCenters()]

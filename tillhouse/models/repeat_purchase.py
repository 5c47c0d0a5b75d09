"""Predict repeat purchases using logistic regression on recency and frequency features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import HOLDOUT_DAYS, cutoff_date
from tillhouse.scratch import materialize

RIDGE_PENALTY = 1e-3


def predict_repeat_purchase(
    sales: DataFrame, horizon_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each customer's repeat purchase ``probability`` at the cutoff and the actual outcome.

    The cutoff is ``horizon_days`` before the latest sale. The model is trained on a snapshot from
    one horizon earlier, so all training labels are known by the cutoff.
    """
    daily_orders = materialize(
        sales.groupBy("customer_email", "sale_date").agg(F.count("*").alias("orders"))
    )
    cutoff = cutoff_date(daily_orders, horizon_days)
    examples = materialize(
        _build_customer_features(
            daily_orders, F.date_sub(cutoff, horizon_days), horizon_days
        )
    )
    probability = F.round(_fit_probability_model(examples), 6).alias("probability")
    customers = _build_customer_features(daily_orders, cutoff, horizon_days)
    return customers.select(
        "customer_email", "prior_orders", "bought_again", probability
    )


def _build_customer_features(
    daily_orders: DataFrame, as_of_date: Column, horizon_days: int
) -> DataFrame:
    """Build existing customers' features at ``as_of_date`` and labels for the following horizon."""
    recency_expr = "min(IF(age >= 0, age, NULL))"
    feature_exprs = [
        f"{recency_expr} / {horizon_days}",
        f"log1p({recency_expr})",
        "log1p(max(age))",
        "log1p(sum(IF(age >= 0, orders, 0)))",
        "log1p(count_if(age >= 0))",
        f"log1p(count_if(age >= 0 AND age < {horizon_days}))",
        f"log1p(count_if(age >= 0 AND age < {2 * horizon_days}))",
    ]
    return (
        daily_orders.withColumn("age", F.datediff(as_of_date, "sale_date"))
        .filter(F.col("age") >= -horizon_days)
        .groupBy("customer_email")
        .agg(
            F.expr("sum(IF(age >= 0, orders, 0)) AS prior_orders"),
            F.expr("any(age < 0) AS bought_again"),
            F.expr(f"array({', '.join(feature_exprs)}) AS features"),
        )
        .filter("prior_orders > 0")
    )


def _fit_probability_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    [(total_count, positive_count)] = examples.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).collect()
    if positive_count in (0, total_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((positive_count + 1) / (total_count + 2))
    training = examples.select(
        array_to_vector("features").alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        training
    )
    log_odds = F.lit(model.intercept)
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        log_odds += F.col("features")[index] * weight
    return 1 / (1 + F.exp(-log_odds))

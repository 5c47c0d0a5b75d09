"""Models must beat simple baselines on held-out sales without data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_sorted_rows, sql_rows
from tests.samples import make_sale
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.models.clusters import FEATURE_COLUMNS, cluster_customers
from tillhouse.models.forecast import backtest_revenue
from tillhouse.models.recommendations import (
    DAMPING_BUYERS,
    NUM_HASH_FUNCTIONS,
    recommend_products,
)
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.sources.sales import read_sales


def split_train_test_by_date(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return train and test (customer, product, date) rows, holding out the last 180 days."""
    sales = sql_rows(
        data_dir, "sources/sales", "customer_email, product_name, sale_date"
    )
    cutoff = max(day for _, _, day in sales) - timedelta(days=180)
    return [row for row in sales if row[2] <= cutoff], [
        row for row in sales if row[2] > cutoff
    ]


def score_whole_catalog(purchases: list[tuple], top_n: int) -> list[tuple]:
    """Compute brute-force recommendations by scoring every unpurchased product per customer."""
    histories = defaultdict(set)
    for customer, product, _ in purchases:
        histories[customer].add(product)
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    catalog = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def select_minhash_anchor(history: set, seed: int) -> str:
        return min(
            history,
            key=lambda item: md5(b"%d:%d" % (seed, catalog.index(item) + 1)).digest(),
        )

    cooccurrences = Counter()
    for history in histories.values():
        anchors = {
            select_minhash_anchor(history, seed) for seed in range(NUM_HASH_FUNCTIONS)
        }
        cooccurrences.update((anchor, item) for anchor in anchors for item in history)

    recommendations = []
    for customer, history in histories.items():
        scores = {
            candidate: max(
                cooccurrences[item, candidate]
                / (cooccurrences[item, item] + DAMPING_BUYERS)
                for item in history
            )
            for candidate in catalog
            if candidate not in history
        }
        top_products = sorted(scores, key=scores.get, reverse=True)[:top_n]
        recommendations += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    return recommendations


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_clusters_are_compact_and_match_nearest_centroid(spark, data_at, scale):
    customers_pdf = queries.customer_clusters(spark, data_at(scale)).toPandas()
    features = np.log1p(
        customers_pdf[list(FEATURE_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf["cluster"].to_numpy() - 1
    assert set(labels) == set(range(5))

    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.37 * (features**2).sum()


@pytest.mark.parametrize(
    "spends", [[5, 5, -3, 0], [1, 2, 4, 8, 16], [1] * 40 + [2, 3, 4, 5, 9000]]
)
def test_cluster_count_matches_distinct_points_up_to_k(sales_of, spends):
    rows = [
        make_sale(customer_email=i, sale_total_price=spend)
        for i, spend in enumerate(spends)
    ]
    clustered = cluster_customers(sales_of(*rows)).collect()
    distinct_points = {max(row.total_revenue, 0) for row in clustered}
    assert len({(max(row.total_revenue, 0), row.cluster) for row in clustered}) == len(
        distinct_points
    )
    assert {row.cluster for row in clustered} == set(
        range(1, min(len(distinct_points), 5) + 1)
    )


def test_forecast_does_not_use_holdout_months(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    perturbed_price = F.expr("IF(sale_date >= '2023-01-01', 999, sale_total_price)")
    assert_same_rows(
        backtest_revenue(sales_df.withColumn("sale_total_price", perturbed_price))
        .drop("actual_revenue")
        .collect(),
        backtest_revenue(sales_df).drop("actual_revenue").collect(),
    )


def test_forecast_without_history_is_zero(sales_of):
    forecasts_df = backtest_revenue(sales_of(make_sale())).orderBy("sale_month")
    assert forecasts_df.select("actual_revenue", "forecast_revenue").collect() == [
        (0, 0.0),
        (0, 0.0),
        (10, 0.0),
    ]


@pytest.mark.parametrize(("scale", "accuracy"), [("0.01", 0.65), ("0.1", 0.75)])
def test_category_predictions_meet_leave_one_out_accuracy(
    spark, data_at, scale, accuracy
):
    products = queries.product_category_fill(spark, data_at(scale)).collect()
    labelled = [row for row in products if row.known_category]
    assert {row.predicted_category for row in products} <= {
        row.known_category for row in labelled
    }
    assert (
        np.mean([row.predicted_category == row.known_category for row in labelled])
        >= accuracy
    )


@pytest.mark.parametrize("own_label", ["Toys", "Food", "Unique", " "])
def test_category_prediction_has_no_label_leakage(sales_of, own_label):
    labels = {
        "red ball": "Toys",
        "big ball": "Toys",
        "red meat": "Food",
        "dry meat": "Food",
    }
    rows = [
        make_sale(product_name=name, product_category=category, product_description="")
        for name, category in (labels | {"soft ball": own_label}).items()
    ]
    prediction_df = predict_categories(sales_of(*rows)).where(
        "product_name = 'soft ball'"
    )
    assert prediction_df.first().predicted_category == "Toys"


def test_category_prediction_is_null_for_sole_labelled_product(sales_of):
    labels = {"a": "Toys", "": ""}
    rows = [
        make_sale(product_name=name, product_category=label)
        for name, label in labels.items()
    ]
    assert collect_sorted_rows(predict_categories(sales_of(*rows))) == [
        ("", None, "Toys"),
        ("a", "Toys", None),
    ]


def test_recommendations_are_exact_when_history_covers_most_of_catalog(
    sales_of, as_if_large
):
    rng = random.Random(1)
    history_sizes = [40, 39, 37, 30, 20, *(rng.randint(1, 9) for _ in range(40))]
    purchases = [
        (str(customer), f"p{product}", rng.randint(1, 28))
        for customer, size in enumerate(history_sizes)
        for product in rng.sample(range(40), size)
    ]
    rows = [
        make_sale(
            customer_email=customer, product_name=product, sale_date=f"1/{day}/2022"
        )
        for customer, product, day in purchases
    ]
    recommendations_df = recommend_products(sales_of(*rows), size=3, holdout_days=0)
    assert_same_rows(recommendations_df.collect(), score_whole_catalog(purchases, 3))


def test_recommendation_partitions_scale_with_input_without_changing_results(
    spark, sales_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "tillhouse.session.FAN_OUT_ROWS_PER_TASK", 10 * NUM_HASH_FUNCTIONS
    )
    monkeypatch.setattr("tillhouse.models.recommendations.PURCHASES_PER_SLICE", 4)
    rng = random.Random(2)
    purchases = [
        (str(customer), f"p{product}", None)
        for customer, size in enumerate([35, 25, *[5] * 12])
        for product in rng.sample(range(40), size)
    ]
    rows = [
        make_sale(customer_email=email, product_name=name)
        for email, name, _ in purchases
    ]
    original_settings = spark.conf.getAll
    recommendations_df = recommend_products(sales_of(*rows), size=3, holdout_days=0)

    assert spark.conf.getAll == original_settings
    assert recommendations_df.rdd.getNumPartitions() == len(purchases) / 10
    assert_same_rows(recommendations_df.collect(), score_whole_catalog(purchases, 3))


def test_repeat_purchase_probabilities_are_valid_with_constant_features(sales_of):
    rows = [make_sale(customer_email=i, sale_date="1/1/2021") for i in range(12)]
    rows += [make_sale(customer_email=i, sale_date="5/1/2022") for i in range(6)]
    predictions = predict_repeat_purchase(
        sales_of(*rows, make_sale(sale_date="12/31/2022"))
    ).collect()
    assert len(predictions) == 12
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_cooccurrence_includes_purchases_years_apart(sales_of):
    history = ["cage", *(f"seeds {number}" for number in range(6)), "perch"]
    rows = [
        make_sale(
            customer_email="old hand", product_name=name, sale_date=f"1/1/{2010 + year}"
        )
        for year, name in enumerate(history)
    ]
    rows += [make_sale(customer_email=i, product_name="popular") for i in range(5)]
    rows += [
        make_sale(customer_email="beginner", product_name=name) for name in history[:2]
    ]
    recommendations_df = recommend_products(sales_of(*rows), size=6, holdout_days=0)
    recommended_rows = recommendations_df.where("customer_email = 'beginner'").collect()
    assert {row.product_name for row in recommended_rows} == set(history[2:])

"""Recommend products using collaborative filtering on purchase histories.

Customers are grouped by MinHash over all their products, as in Das et al., "Google News
Personalization" (2007): each hash function selects one product as a customer's anchor, and two
customers share it with probability equal to the Jaccard similarity of their histories. An anchor is
related to every product its group bought, regardless of purchase date. Every purchase therefore
contributes, and the cost is linear in the number of purchases, even for a customer who has bought
everything, such as the guest checkout.

A product's score for a customer is its highest similarity to any of their purchases. The
recommendations are the exact top N by that score over the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import HOLDOUT_DAYS, cutoff_date
from tillhouse.operators.lookup import Lookup, join_lookup
from tillhouse.operators.ordering import number_rows, with_running_totals
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.stacking import union_with_labels
from tillhouse.scratch import materialize
from tillhouse.session import tuned_for_fan_out

NUM_RECOMMENDATIONS = 10
NUM_HASH_FUNCTIONS = 16
# Shrinkage term that down-weights anchors with few customers.
DAMPING_BUYERS = 20
# To limit skew, a customer's candidates are split into one extra slice per this many purchases.
PURCHASES_PER_SLICE = 100


def recommend_products(
    sales: DataFrame, size: int = NUM_RECOMMENDATIONS, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the top ``size`` unpurchased products for each customer.

    Products are ranked by score and then by buyer count, so a customer gets fewer results only if
    no unpurchased products remain. The last ``holdout_days`` days of sales are held out for
    testing; pass 0 to train on all sales.
    """
    training = sales.filter(F.col("sale_date") <= cutoff_date(sales, holdout_days))
    customer_products = materialize(
        training.select("customer_email", "product_name").distinct()
    )
    # Each purchase fans out to its customer's anchors, and later to a page of related products.
    with tuned_for_fan_out(
        sales.sparkSession,
        customer_products.count() * max(NUM_HASH_FUNCTIONS, 2 * size),
    ):
        return materialize(_rank_unpurchased_products(customer_products, size))


def _rank_unpurchased_products(customer_products: DataFrame, size: int) -> DataFrame:
    # Use each product's popularity rank as its ID.
    buyer_counts = customer_products.groupBy("product_name").agg(
        F.count("*").alias("buyers")
    )
    with_sort_key = buyer_counts.withColumn("rarity", -F.col("buyers"))
    catalog = number_rows(with_sort_key, ["rarity", "product_name"], "product").drop(
        "rarity"
    )

    with_product_ids = join_lookup(customer_products, catalog, ["product_name"]).drop(
        "product_name"
    )
    ranked_purchases = with_running_totals(
        with_product_ids, ["product"], {"no": "1"}, ["customer_email"]
    )
    purchases = materialize(
        ranked_purchases.selectExpr(
            "customer_email", "running_no AS place", "overall_no AS history", "product"
        )
    )

    scores = _score_unpurchased_products(purchases, size)
    top_products = rank_top_n(
        scores, size, "score", "product", "rank_no", within=["customer_email"]
    )
    recommendations = join_lookup(
        top_products, catalog.drop("buyers"), ["product"], keys_from=purchases
    )
    return recommendations.select("customer_email", "rank_no", "product_name")


def _score_unpurchased_products(purchases: DataFrame, size: int) -> DataFrame:
    """Score each customer's unpurchased candidates, drawn from related and popular products.

    With n purchases, the ``size + n`` most popular products always include enough unpurchased ones,
    so each purchase adds one candidate. A customer's candidates share a partition so that they can
    be pruned to the top N locally; only long histories are split across several tasks.
    """
    popular_expr = f"explode(sequence(IF(place = 1, 1, place + {size}), place + {size})) AS product"
    candidates = {
        "related": _find_related_candidates(purchases, size),
        "popular": purchases.selectExpr(
            "customer_email", "history", popular_expr, "0D AS score"
        ),
        "bought": purchases.select("customer_email", "history", "product"),
    }
    slice_expr = f"product % (history div {PURCHASES_PER_SLICE} + 1) AS slice"
    return (
        union_with_labels("reason", candidates)
        .selectExpr(
            "customer_email",
            slice_expr,
            "reason = 'bought' AS is_bought",
            "product",
            "score",
        )
        .repartition("customer_email", "slice")
        .groupBy("customer_email", "slice", "product")
        .agg(F.max("score").alias("score"), F.expr("any(is_bought) AS is_bought"))
        .filter("NOT is_bought")
    )


def _find_related_candidates(purchases: DataFrame, size: int) -> DataFrame:
    """Return candidates covering the ``size`` most similar unpurchased products per purchase.

    Less similar products cannot reach the top N. Related products are paginated, and the first page
    is nearly always enough. If the customer has bought too much of it, further pages are read until
    enough candidates would remain even after excluding their entire purchase history.
    """
    page_size = 2 * size
    paginated = _rank_related_products(purchases).withColumn(
        "page", F.expr(f"(closeness - 1) div {page_size}")
    )
    page_lookup = Lookup(materialize(paginated), ["product", "page"])

    purchase_cols = ["customer_email", "product", "history"]
    within_rank_limit = f"closeness < history + {size}"
    last_page = f"(least(history + {size} - 1, relations) - 1) div {page_size}"
    first_page_candidates = page_lookup.join(
        purchases.selectExpr(*purchase_cols, "0L AS page")
    ).filter(within_rank_limit)
    purchased = purchases.selectExpr("customer_email", "product AS other")
    extra_pages = (
        first_page_candidates.filter(f"{last_page} > 0")
        .join(purchased, ["customer_email", "other"], "left_semi")
        .groupBy(*purchase_cols, "relations")
        .count()
        .filter(F.col("count") > page_size - size)
        .selectExpr(*purchase_cols, f"explode(sequence(1, {last_page})) AS page")
    )
    extra_candidates = page_lookup.join(materialize(extra_pages)).filter(
        within_rank_limit
    )
    candidates = first_page_candidates.unionByName(extra_candidates)
    return candidates.selectExpr(
        "customer_email", "history", "other AS product", "score"
    )


def _rank_related_products(purchases: DataFrame) -> DataFrame:
    """Rank products for each anchor ``product`` by the share of its group that bought them."""
    hash_exprs = (
        f"substr(md5(concat({seed}, ':', product)), 1, 15)"
        for seed in range(NUM_HASH_FUNCTIONS)
    )
    anchors = [
        F.expr(f"min_by(product, bigint(conv({hash_expr}, 16, 10)))")
        for hash_expr in hash_exprs
    ]
    customer_anchors = materialize(
        purchases.groupBy("customer_email").agg(
            F.array_distinct(F.array(anchors)).alias("anchors")
        )
    )
    cooccurrences = join_lookup(
        purchases, customer_anchors, ["customer_email"]
    ).selectExpr("explode(anchors) AS anchor", "product AS other")
    pair_counts = materialize(
        cooccurrences.groupBy(F.col("anchor").alias("product"), "other").count()
    )
    group_sizes = pair_counts.filter("product = other").selectExpr(
        "product", "count AS members"
    )
    pairs = join_lookup(
        pair_counts.filter("product != other"), group_sizes, ["product"]
    ).selectExpr("product", "other", f"count / (members + {DAMPING_BUYERS}) AS score")
    ranked = with_running_totals(
        pairs, [F.desc("score"), "other"], {"no": "1"}, within=["product"]
    )
    return ranked.withColumnsRenamed(
        {"running_no": "closeness", "overall_no": "relations"}
    )

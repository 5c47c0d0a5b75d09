"""Predict product categories from names and descriptions using a naive Bayes text classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_not_blank
from tillhouse.operators.lookup import join_lookup
from tillhouse.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Length normalisation: a text's total weight is capped at this many words, so that a few very long
# descriptions don't dominate the model (Rennie et al., 2003).
FULL_WEIGHT_WORDS = 20
# Smoothing pseudo-count per word, in products, distributed across categories by their priors.
SMOOTHING_PRODUCTS = 20
# Weights and scores are summed as fixed-point integers, so summation order can't affect near-ties
# and subtracting a product's contribution is exact.
_FIXED_POINT_SCALE = 10**6


def predict_categories(sales: DataFrame) -> DataFrame:
    """Return each product's ``known_category`` (null if unlabelled) and ``predicted_category``.

    Predictions are leave-one-out, so a mismatch flags a potentially incorrect label. No refitting
    is needed: the model is a table of sums, and the product's own contribution is subtracted from
    them.
    """
    variants = materialize(
        sales.select(
            "product_name", "product_category", "product_description"
        ).distinct()
    )
    category = F.min(
        F.when(is_not_blank("product_category"), F.col("product_category"))
    )
    products = materialize(
        variants.groupBy("product_name").agg(category.alias("known_category"))
    )
    words = materialize(_words(join_lookup(variants, products, ["product_name"])))

    is_labelled = "known_category IS NOT NULL"
    label = F.col("known_category").alias("category")
    category_sizes = (
        products.filter(is_labelled).groupBy(label).agg(F.count("*").alias("size"))
    )
    word_weights = (
        words.filter(is_labelled)
        .groupBy("word", label)
        .agg(F.sum("weight").alias("usage"))
    )
    model = materialize(join_lookup(word_weights, category_sizes, ["category"]))

    # A category with no matching words is scored on its prior alone. Only the largest can then win,
    # or the second largest if leaving the product out changes their order.
    top_categories = category_sizes.orderBy(F.desc("size"), "category").take(2)
    if not top_categories:
        return products.withColumn("predicted_category", F.col("known_category"))
    fallback_categories = F.array(
        *[
            F.struct(F.lit(name), F.lit(size).cast("long"))
            for name, size in top_categories
        ]
    )
    fallbacks = products.select(
        "*", F.inline(fallback_categories).alias("category", "size")
    )
    candidates = join_lookup(words, model, ["word"]).unionByName(
        fallbacks, allowMissingColumns=True
    )
    return _select_best_category(candidates, products.filter(is_labelled).count())


def _words(variants: DataFrame) -> DataFrame:
    """Tokenise products into weighted words, with separate features for name and description."""
    product_cols = ["product_name", "known_category"]
    tokens_expr = f"array_distinct(regexp_extract_all(lower(text), r'{WORD_PATTERN}', 0)) AS found"
    weight_expr = f"{FULL_WEIGHT_WORDS * _FIXED_POINT_SCALE} div greatest(size(found), {FULL_WEIGHT_WORDS}) AS weight"
    return (
        variants.selectExpr(
            *product_cols, "posexplode(array(product_name, product_description))"
        )
        .toDF(*product_cols, "field", "text")
        .selectExpr(*product_cols, "field", tokens_expr)
        .selectExpr("*", weight_expr)
        .selectExpr(*product_cols, "field", "weight", "explode(found) AS word")
        .groupBy(*product_cols, F.expr("concat(field, ':', word) AS word"))
        .agg(F.max("weight").alias("weight"))
    )


def _select_best_category(candidates: DataFrame, labelled_count: int) -> DataFrame:
    """Return the candidate category with the highest leave-one-out score for each product."""
    is_own_category = F.col("category").eqNullSafe(F.col("known_category")).cast("int")
    other_product_count = labelled_count - F.col("known_category").isNotNull().cast(
        "int"
    )
    leave_one_out_weight = (
        F.col("usage") - is_own_category * F.col("weight")
    ) / _FIXED_POINT_SCALE
    lift = F.log1p(
        F.try_divide(leave_one_out_weight, SMOOTHING_PRODUCTS * F.col("prior"))
    )
    scores = (
        candidates.withColumn(
            "prior", F.try_divide(F.col("size") - is_own_category, other_product_count)
        )
        .groupBy("product_name", "known_category", "category", "prior")
        .agg(
            (
                F.sum(F.zeroifnull(lift * F.col("weight")).cast("long"))
                / _FIXED_POINT_SCALE
            ).alias("lift")
        )
    )
    best_category_expr = (
        "min(IF(prior > 0, struct(-ln(prior) - lift, category), NULL)).category"
    )
    return scores.groupBy("product_name", "known_category").agg(
        F.expr(best_category_expr).alias("predicted_category")
    )

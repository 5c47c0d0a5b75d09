"""Customer analytics: RFM segments, cohort retention, spend by pet type and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import with_category
from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import as_money, money_average
from tillhouse.functions.ratios import safe_divide
from tillhouse.functions.text import normalize_text, is_not_blank
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.totals import global_aggregate, with_group_total
from tillhouse.scratch import materialize

SCORE_LEVELS = 5
# Ranking expression for each score; higher is better.
SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "total_revenue",
}


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency, order count and total spend for each customer.

    Recency is the number of days from the customer's last sale to the latest sale in the dataset.
    """
    customers = materialize(
        sales.groupBy("customer_email").agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("order_count"),
            F.sum("sale_total_price").alias("total_revenue"),
        )
    )
    [(max_sale_date,)] = customers.agg(F.max("last_sale")).collect()
    recency = F.datediff(F.lit(max_sale_date), "last_sale").alias("recency_days")
    return customers.select(
        "customer_email", recency, "order_count", as_money("total_revenue")
    )


def compute_rfm_segments(sales: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, order count and spend.

    A score is 1 plus the number of full quintiles of customers ranked strictly lower, so ties get
    the same score. ``segment`` concatenates the three scores.
    """
    customers = compute_rfm_metrics(sales)
    score_cols = [
        F.expr(f"1 + size(filter(steps.{score}, step -> {expr} >= step)) AS {score}")
        for score, expr in SCORE_EXPRESSIONS.items()
    ]
    scored = customers.withColumn("steps", _compute_score_thresholds(customers)).select(
        "*", *score_cols
    )
    return scored.drop("steps").withColumn(
        "segment", F.concat_ws("", *SCORE_EXPRESSIONS)
    )


def _compute_score_thresholds(customers: DataFrame) -> Column:
    """Compute each metric's thresholds for scores 2 to 5, or null where no value qualifies.

    Scoring needs only these twelve exact values, which avoids joining or sorting the customers.
    """
    metric_structs = [
        f"struct('{score}' AS score, CAST({expr} AS decimal(21,2)) AS value)"
        for score, expr in SCORE_EXPRESSIONS.items()
    ]
    grouped_values = customers.selectExpr(
        f"inline(array({', '.join(metric_structs)}))"
    ).groupBy("score", "value")
    ranked = with_running_totals(
        grouped_values.count(), ["value"], {"customers": "count"}, within=["score"]
    )
    quintile_expr = (
        f"{SCORE_LEVELS} * (running_customers - count) div overall_customers"
    )

    def build_thresholds(score: str) -> Column:
        thresholds = [
            F.expr(
                f"min(IF(score = '{score}' AND {quintile_expr} >= {level}, value, NULL))"
            )
            for level in range(1, SCORE_LEVELS)
        ]
        return F.array(*thresholds).alias(score)

    return global_aggregate(
        ranked, F.struct(*[build_thresholds(score) for score in SCORE_EXPRESSIONS])
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    customer_months = sales.groupBy(
        "customer_email", month_number().alias("month")
    ).agg(F.sum("sale_total_price").alias("revenue"))
    cohort_months = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_email"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        # Every customer is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_months.select(
        month_start("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        as_money("revenue"),
    )


def aggregate_spend_by_pet_type(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct pet counts by pet type and product category."""
    pet_key = ["customer_email", "customer_pet_name"]
    enriched_sales = with_category(
        sales, "customer_pet_type", *pet_key, "sale_total_price"
    )
    category_spend = materialize(
        enriched_sales.groupBy(
            F.col("customer_pet_type").alias("pet_type"), "product_category"
        ).agg(
            F.count_distinct(*pet_key).alias("pet_count"),
            F.sum("sale_total_price").alias("revenue"),
        )
    )
    return with_group_total(
        category_spend, category_spend, "revenue", ["pet_type"]
    ).select(
        "pet_type",
        "product_category",
        "pet_count",
        as_money("revenue"),
        money_average("revenue", "pet_count").alias("revenue_per_pet"),
        (safe_divide("revenue", "group_total") * 100).alias("pet_type_share_pct"),
    )


def resolve_identities(sales: DataFrame) -> DataFrame:
    """Map each email to a canonical email, the minimum in its connected component.

    Two emails match if they differ only by case and leading or trailing spaces, or share a full
    name and postal code. Matching is transitive, with no depth limit. Blank emails are excluded,
    and blank postal codes never match.
    """
    match_keys = ["customer_first_name", "customer_last_name", "postal_code"]
    customer_details = materialize(
        sales.filter(is_not_blank("customer_email"))
        .withColumn("postal_code", F.trim("customer_postal_code"))
        .select("customer_email", *match_keys)
        .distinct()
    )
    emails = customer_details.select("customer_email").distinct()
    normalized = customer_details.withColumn("folded", normalize_text("customer_email"))
    email_edges = _link_to_min_email(normalized, ["folded"])
    name_postal_edges = _link_to_min_email(
        customer_details.filter(is_not_blank("postal_code")), match_keys
    )

    aliases = find_component_roots(email_edges.union(name_postal_edges)).toDF(
        "customer_email", "person_email"
    )
    group_sizes = aliases.groupBy("person_email").agg(
        (F.count("*") + 1).alias("group_size")
    )
    identity_groups = join_lookup(aliases, group_sizes, ["person_email"]).unionByName(
        group_sizes.withColumn("customer_email", F.col("person_email"))
    )
    return emails.join(identity_groups, "customer_email", "left").selectExpr(
        "customer_email",
        "coalesce(person_email, customer_email) AS person_email",
        "coalesce(group_size, 1) AS group_size",
    )


def _link_to_min_email(customer_details: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link each email to the minimum email sharing its ``match_keys``, avoiding all-pairs edges."""
    email_bounds = customer_details.groupBy(*match_keys).agg(
        F.min("customer_email").alias("smallest"),
        F.max("customer_email").alias("largest"),
    )
    min_emails = materialize(email_bounds.filter("smallest < largest").drop("largest"))
    return join_lookup(customer_details, min_emails, match_keys).select(
        "customer_email", "smallest"
    )

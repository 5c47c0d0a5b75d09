"""Detect sales that load successfully but violate business rules and distort the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import as_money
from tillhouse.sources.columns import NATURAL_KEYS

# Maps each rule name to the SQL predicate that flags a violation. A sale may violate several rules.
PLAUSIBILITY_RULES = {
    "charged_above_list_price": "abs(sale_total_price) > abs(product_price * sale_quantity)",
    "charged_below_list_price": "abs(sale_total_price) < abs(product_price * sale_quantity)",
    "given_away": "sale_total_price = 0 AND sale_quantity > 0",
    "quantity_and_total_differ_in_sign": "sign(sale_quantity) * sign(sale_total_price) < 0",
    "sold_before_release": "sale_date < product_release_date",
    "sold_after_expiry": "sale_date > product_expiry_date AND sale_quantity > 0",
    "rating_out_of_range": "product_rating NOT BETWEEN 1 AND 5",
    "blank_natural_key": " OR ".join(
        f"trim({key}) = ''" for key in NATURAL_KEYS.values()
    ),
}


def summarize_implausible_sales(
    sales: DataFrame, rules: Mapping[str, str] = PLAUSIBILITY_RULES
) -> DataFrame:
    """Return the count, revenue and percentage of sales that violate each rule, per source.

    Sales are aggregated by their violation flags before unpivoting, so each sale is evaluated once
    and never exploded into one row per rule.
    """
    flags = [F.expr(condition).alias(name) for name, condition in rules.items()]
    totals_by_flags = sales.groupBy("source", *flags).agg(
        F.count("*").alias("orders"), F.sum("sale_total_price").alias("amount")
    )
    return (
        totals_by_flags.unpivot(
            ["source", "orders", "amount"], list(rules), "finding", "is_shown"
        )
        .groupBy("source", "finding")
        .agg(
            F.expr("sum(IF(is_shown, orders, 0)) AS order_count"),
            F.expr("sum(IF(is_shown, amount, 0)) AS revenue"),
            F.expr(
                "100 * sum(IF(is_shown, orders, 0)) / sum(orders) AS order_share_pct"
            ),
        )
        .withColumn("revenue", as_money("revenue"))
    )

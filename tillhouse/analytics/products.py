"""Product analytics: price history, ABC classification, ratings, returns and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import as_money
from tillhouse.functions.ratios import safe_divide
from tillhouse.functions.statistics import correlation, slope
from tillhouse.marts.quality import mean_rating
from tillhouse.marts.totals import rated_products
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.members import aggregate_by_key
from tillhouse.operators.ordering import with_running_totals
from tillhouse.scratch import materialize

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

BASKET_KEY = ("customer_email", "store_name", "sale_date")
MIN_BASKETS = 5
MAX_SET_SIZE = 4


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A new version starts whenever a product's minimum daily price changes. The windows run over
    daily aggregates, so even a high-volume product has at most one row per day.
    """
    daily_prices = sales.groupBy("product_name", "sale_date").agg(
        F.min("product_price").alias("product_price"), F.count("*").alias("order_count")
    )
    date_window = Window.partitionBy("product_name").orderBy("sale_date")
    price_changed = ~F.col("product_price").eqNullSafe(
        F.lag("product_price").over(date_window)
    )
    versions = (
        daily_prices.withColumn("changes", price_changed)
        .withColumn("version_no", F.count_if("changes").over(date_window).cast("int"))
        .groupBy("product_name", "version_no", "product_price")
        .agg(
            F.min("sale_date").alias("valid_from"),
            F.sum("order_count").alias("order_count"),
        )
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("product_name").orderBy("version_no")
    )
    return versions.select(
        "product_name",
        "version_no",
        "product_price",
        "valid_from",
        next_valid_from.alias("valid_to"),
        "order_count",
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product is 'A' if higher-ranked products account for less than 80% of total revenue, 'B' if
    less than 95%, and 'C' otherwise.
    """
    products = sales.groupBy("product_name").agg(
        F.sum("sale_total_price").alias("revenue")
    )
    ranked = with_running_totals(
        products.withColumn("revenue", as_money("revenue")),
        order_by=[F.desc("revenue"), "product_name"],
        sums={"products": "1", "revenue": "revenue"},
    )
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    total_revenue = F.col("overall_revenue")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_name",
        "revenue",
        F.col("running_products").alias("revenue_rank"),
        safe_divide("running_revenue", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def correlate_ratings_with_units(sales: DataFrame) -> DataFrame:
    """Compute the correlation and slope of units sold against mean product rating per category."""
    products = rated_products(sales).withColumn("rating", mean_rating())
    return products.groupBy("product_category").agg(
        F.count("*").alias("product_count"),
        correlation("rating", "total_quantity").alias("corr_rating_vs_units"),
        slope("rating", "total_quantity").alias("units_per_rating_point"),
    )


def compute_return_rates(sales: DataFrame) -> DataFrame:
    """Compute each product's refunds and return rate, along with its category's return rate.

    A return is a sale with a negative quantity; the marts only report totals net of returns. Rates
    are units returned per unit sold, or null if no units were sold.
    """
    sum_exprs = {
        "units_sold": "greatest(sale_quantity, 0)",
        "units_returned": "-least(sale_quantity, 0L)",
        "refunds": "IF(sale_quantity < 0, -sale_total_price, 0)",
    }
    products = materialize(
        aggregate_by_key(sales, ["product_name"], ["product_category"], sum_exprs)
    )
    category_rates = products.groupBy("product_category").agg(
        safe_divide(F.sum("units_returned"), F.sum("units_sold")).alias(
            "category_return_rate"
        )
    )
    return join_lookup(products, category_rates, ["product_category"]).select(
        "product_name",
        "product_category",
        "units_sold",
        "units_returned",
        as_money("refunds"),
        safe_divide("units_returned", "units_sold").alias("return_rate"),
        "category_return_rate",
    )


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, max_size: int = MAX_SET_SIZE
) -> DataFrame:
    """Find product sets that appear in at least ``min_baskets`` baskets.

    A basket is one customer's purchases in one store on one day. ``support`` is the fraction of
    all baskets that contain the set.
    """
    line_items = sales.select(*BASKET_KEY, "product_name").distinct()
    basket_items = materialize(
        line_items.select(
            F.struct(*BASKET_KEY).alias("basket"), F.col("product_name").alias("item")
        )
    )
    return frequent_itemsets(basket_items, min_baskets, max_size).select(
        *[
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ],
        F.size("items").alias("set_size"),
        "basket_count",
        "support",
    )

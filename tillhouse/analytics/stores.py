"""Store analytics: rolling revenue, geographic rollups, top products, order values and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import with_dimension_attributes
from tillhouse.functions.money import as_money, money_average
from tillhouse.functions.ratios import safe_divide
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.totals import with_group_total
from tillhouse.scratch import materialize

TRAILING_DAYS = 28
TOP_PRODUCTS_PER_STORE = 10


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute each store's daily revenue with trailing 28-day and year-to-date totals.

    The windows run over daily aggregates, so even a high-volume store has at most one row per day.
    """
    date_window = Window.partitionBy("store_name").orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy("store_name", F.year("sale_date")).orderBy(
        "sale_date"
    )
    daily_totals = _aggregate_totals(sales, "store_name", "sale_date").select(
        "*",
        F.sum("revenue")
        .over(date_window.rangeBetween(1 - TRAILING_DAYS, 0))
        .alias("revenue_28d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )
    money_cols = ("revenue", "revenue_28d", "revenue_ytd")
    return daily_totals.withColumns({name: as_money(name) for name in money_cols})


def build_geo_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by city, country and grand total, with exact customer counts at every level.

    ``share_pct`` is a city's share of its country's revenue, or a country's share of the total.
    """
    projected = sales.select("store_name", "customer_email", "sale_total_price")
    enriched_sales = with_dimension_attributes(
        projected, sales, "store_name", "store_country", "store_city"
    )
    geo_totals = materialize(
        _aggregate_totals(
            enriched_sales, "store_country", "store_city", "customer_email"
        )
        .rollup("store_country", "store_city")
        .agg(
            F.expr(
                "CAST(grouping(store_country) + grouping(store_city) AS int) AS height"
            ),
            F.sum("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_email").alias("customer_count"),
        )
    )
    parent_totals = geo_totals.filter("height > 0").selectExpr(
        "height - 1 AS height",
        "IF(height = 1, store_country, '') AS parent",
        "revenue AS whole",
    )
    return (
        geo_totals.withColumn("parent", F.expr("IF(height = 0, store_country, '')"))
        .join(parent_totals, ["height", "parent"], "left")
        .select(
            F.expr("array('city', 'country', 'total')[height] AS geo_level"),
            F.col("store_country").alias("geo_country"),
            F.col("store_city").alias("geo_city"),
            as_money("revenue"),
            "order_count",
            "customer_count",
            (safe_divide("revenue", "whole") * 100).alias("share_pct"),
        )
    )


def get_top_products(
    sales: DataFrame, top_n: int = TOP_PRODUCTS_PER_STORE
) -> DataFrame:
    """Return each store's ``top_n`` products by units sold, with their share of its total units."""
    product_totals = materialize(
        sales.groupBy("store_name", "product_name").agg(
            F.sum("sale_quantity").alias("total_quantity"),
            F.sum("sale_total_price").alias("revenue"),
        )
    )
    top_products = rank_top_n(
        product_totals,
        top_n,
        "total_quantity",
        "product_name",
        "rank_in_store",
        ["store_name"],
    )
    return with_group_total(
        top_products, product_totals, "total_quantity", ["store_name"]
    ).select(
        "store_name",
        "rank_in_store",
        "product_name",
        "total_quantity",
        as_money("revenue"),
        safe_divide("total_quantity", "group_total").alias("units_share"),
    )


def compute_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute each store's median, 90th-percentile and average order value.

    Percentiles are exact (nearest-rank method). Equal order values are grouped and ranked by a
    distributed running count, so no single task has to hold all of a store's orders.
    """
    value_counts = _aggregate_totals(sales, "store_name", "sale_total_price")
    ranked = with_running_totals(
        value_counts, ["sale_total_price"], {"orders": "order_count"}, ["store_name"]
    )

    def percentile(percent: int) -> Column:
        meets_percentile = (
            F.col("running_orders") * 100 >= F.col("overall_orders") * percent
        )
        return F.min(F.when(meets_percentile, F.col("sale_total_price")))

    store_stats = ranked.groupBy("store_name").agg(
        F.sum("order_count").alias("order_count"),
        percentile(50).alias("median_check"),
        percentile(90).alias("p90_check"),
        F.sum("revenue").alias("revenue"),
    )
    return store_stats.withColumn(
        "avg_check", money_average("revenue", "order_count")
    ).drop("revenue")


def rank_sellers(sales: DataFrame) -> DataFrame:
    """Rank sellers by revenue within each store and compute their share of store revenue."""
    ranked = with_running_totals(
        _aggregate_totals(sales, "store_name", "seller_email"),
        order_by=[F.desc("revenue"), "seller_email"],
        sums={"sellers": "1", "revenue": "revenue"},
        within=["store_name"],
    )
    return ranked.select(
        "store_name",
        "seller_email",
        as_money("revenue"),
        "order_count",
        money_average("revenue", "order_count").alias("avg_check"),
        F.col("running_sellers").cast("int").alias("rank_in_store"),
        (safe_divide("revenue", "overall_revenue") * 100).alias("store_share_pct"),
    )


def _aggregate_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    return sales.groupBy(*group_cols).agg(
        F.sum("sale_total_price").alias("revenue"), F.count("*").alias("order_count")
    )

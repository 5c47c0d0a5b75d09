"""Time-based analytics: period comparisons, revenue bridge, seasonality and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import (
    aggregate_by_category_month,
    aggregate_by_product_period,
    with_category,
    with_dimension_attributes,
)
from tillhouse.functions.money import as_money, money_average
from tillhouse.functions.ratios import safe_divide, percent_change
from tillhouse.operators.totals import global_aggregate
from tillhouse.scratch import materialize


def compare_periods(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each category's monthly revenue.

    Prior-period revenue is null if the category had no sales in that exact month.
    """
    month_window = Window.partitionBy("product_category").orderBy("month")
    monthly_revenue = aggregate_by_category_month(sales).withColumn(
        "revenue", as_money("revenue")
    )
    comparison = monthly_revenue.select(
        "product_category",
        F.expr("CAST(month div 12 AS int) AS cal_year"),
        F.expr("month % 12 + 1 AS cal_month"),
        "revenue",
        F.max("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("prev_month_revenue"),
        F.max("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("prev_year_revenue"),
    )
    return comparison.select(
        "*",
        percent_change("revenue", "prev_month_revenue").alias("month_change_pct"),
        percent_change("revenue", "prev_year_revenue").alias("year_change_pct"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive components.

    For a product sold in both years, ``volume_effect`` is the change in units times the prior
    year's revenue per unit, and ``price_effect`` is the remainder. If prior-year net units are not
    positive, the entire change is attributed to volume. ``new_products`` and ``dropped_products``
    cover products sold in only one of the two years.
    """
    changes = _compute_product_changes(
        aggregate_by_product_period(sales, F.year("sale_date").alias("year"))
    )
    bridge_exprs = {
        "prev_year_revenue": "earlier",
        "volume_effect": "volume",
        "price_effect": "later - earlier - volume",
        "new_products": "IF(earlier IS NULL, later, 0)",
        "dropped_products": "IF(later IS NULL, -earlier, 0)",
        "revenue": "later",
    }
    agg_exprs = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in bridge_exprs.items()
    ]
    yearly_totals = materialize(
        changes.groupBy("product_category", "cal_year").agg(*agg_exprs)
    )
    # Exclude the first year (no baseline) and the generated year after the last (no sales yet).
    boundary_years = global_aggregate(
        yearly_totals, F.expr("array(min(cal_year), max(cal_year))")
    )
    bridge = yearly_totals.filter(~F.array_contains(boundary_years, F.col("cal_year")))
    return bridge.select("product_category", "cal_year", *map(as_money, bridge_exprs))


def _compute_product_changes(product_years: DataFrame) -> DataFrame:
    """Compute prior-year revenue, current revenue and the volume effect per product and year."""
    exploded_years = product_years.selectExpr(
        "*", "explode(array(year, year + 1)) AS cal_year"
    )
    year_pairs = exploded_years.groupBy(
        "product_name", "product_category", "cal_year"
    ).agg(
        F.expr("sum(IF(year < cal_year, revenue, NULL)) AS earlier"),
        F.expr("sum(IF(year = cal_year, revenue, NULL)) AS later"),
        F.expr("sum(IF(year < cal_year, units, NULL)) AS earlier_units"),
        F.expr("sum(IF(year = cal_year, units, NULL)) AS later_units"),
    )
    change_at_prior_price = money_average(
        "(earlier * (later_units - earlier_units))", "earlier_units"
    )
    revenue_change = F.col("later") - F.col("earlier")
    volume_effect = F.when(F.col("earlier_units") > 0, change_at_prior_price).otherwise(
        revenue_change
    )
    cast_pairs = year_pairs.withColumns(
        {name: as_money(name) for name in ("earlier", "later")}
    )
    return cast_pairs.withColumn("volume", volume_effect)


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Compute each category's average revenue and seasonal index by calendar month.

    The index is relative to the category's overall monthly average. Averages cover the first
    through the last month with any sale; months in which the category has no sales count as zero.
    """
    monthly_revenue = materialize(aggregate_by_category_month(sales))
    month_range = F.expr(
        "struct(min(month) AS start, max(month) - min(month) + 1 AS size)"
    )
    monthly_sums_sql = ", ".join(
        f"sum(IF(month % 12 = {index}, revenue, 0))" for index in range(12)
    )
    seasonal_totals = (
        monthly_revenue.groupBy("product_category")
        .agg(
            F.sum("revenue").alias("total"),
            F.expr(f"array({monthly_sums_sql}) AS year"),
        )
        .select(
            "product_category", "total", F.posexplode("year").alias("index", "revenue")
        )
        .withColumn("span", global_aggregate(monthly_revenue, month_range))
        .withColumn(
            "month_count",
            F.expr("(span.size + 11 - pmod(index - span.start, 12)) div 12"),
        )
        .filter("month_count > 0")
    )
    avg_revenue = safe_divide("revenue", "month_count")
    return seasonal_totals.select(
        "product_category",
        (F.col("index") + 1).alias("cal_month"),
        F.col("month_count").cast("int"),
        avg_revenue.alias("avg_revenue"),
        safe_divide(avg_revenue, safe_divide("total", "span.size")).alias(
            "seasonal_index"
        ),
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of revenue, units and order metrics by year, category and customer country.

    Rolled-up dimensions are null. Subtotals are derived from the finest-grain aggregates, so the
    sales rows are aggregated only once.
    """
    dimensions = ["cal_year", "product_category", "customer_country"]
    enriched_sales = with_category(
        sales, "customer_email", "sale_date", "sale_total_price", "sale_quantity"
    )
    enriched_sales = with_dimension_attributes(
        enriched_sales, sales, "customer_email", "customer_country"
    )
    base_totals = (
        enriched_sales.withColumn("cal_year", F.year("sale_date"))
        .groupBy(*dimensions)
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum("sale_quantity").alias("total_quantity"),
            F.count("*").alias("order_count"),
        )
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("revenue", "total_quantity", "order_count")
    ]
    avg_order_value = money_average("revenue", "order_count").alias("avg_check")
    cube = base_totals.cube(*dimensions).agg(*agg_exprs)
    return cube.select(
        *dimensions,
        as_money("revenue"),
        "total_quantity",
        "order_count",
        avg_order_value,
    )

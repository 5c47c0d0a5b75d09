"""Sales over time: monthly and yearly trends, and a comparison of the first and last years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.functions.money import MONEY_TYPE, as_money, money_average
from tillhouse.functions.ratios import percent_change
from tillhouse.marts.mart import Mart, report_table
from tillhouse.marts.totals import WarehouseTotals
from tillhouse.warehouse.fact import FACT

MONTH_KEY = ("cal_year", "cal_month")
TREND_COLUMNS = {
    "cal_year": "int",
    "cal_month": "int",
    "revenue": MONEY_TYPE,
    "order_count": "bigint",
    "avg_order_value": MONEY_TYPE,
}


def rollup_sales(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and order count per calendar month with sales. Supports streaming input."""
    return sales.groupBy(*year_and_month()).agg(
        F.sum("sale_total_price").alias("revenue"), F.count("*").alias("order_count")
    )


def rollup_warehouse(totals: WarehouseTotals) -> DataFrame:
    """Aggregate monthly revenue and order count from the warehouse fact table."""
    fact = totals.store.read(FACT)
    return rollup_sales(fact.withColumnRenamed("total_price", "sale_total_price"))


def monthly_trend(months: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    return _build_trend(months, *MONTH_KEY)


def yearly_trend(months: DataFrame) -> DataFrame:
    """Return yearly revenue, order count and average order value (over sales, not months)."""
    years = months.groupBy("cal_year").agg(
        F.sum("revenue").alias("revenue"), F.sum("order_count").alias("order_count")
    )
    return _build_trend(years, "cal_year")


def first_against_last_year(months: DataFrame) -> DataFrame:
    """Compare revenue in the earliest and latest years. Returns one row, all null if no sales."""
    comparison = yearly_trend(months).agg(
        F.min("cal_year").alias("compare_year_low"),
        F.max("cal_year").alias("compare_year_high"),
        F.min_by("revenue", "cal_year").alias("revenue_year_low"),
        F.max_by("revenue", "cal_year").alias("revenue_year_high"),
    )
    change_pct = percent_change("revenue_year_high", "revenue_year_low")
    return comparison.withColumn("revenue_change_pct", change_pct)


def _build_trend(rollup: DataFrame, *period_cols: str) -> DataFrame:
    avg_order_value = money_average("revenue", "order_count").alias("avg_order_value")
    return rollup.select(
        *period_cols, as_money("revenue"), "order_count", avg_order_value
    )


MART = Mart(
    report_table(
        "rpt_sales_by_time",
        **TREND_COLUMNS,
        compare_year_low="int",
        compare_year_high="int",
        revenue_year_low=MONEY_TYPE,
        revenue_year_high=MONEY_TYPE,
        revenue_change_pct="double",
    ),
    rollup_sales,
    rollup_warehouse,
    sections={
        "monthly_trend": monthly_trend,
        "yearly_trend": yearly_trend,
        "compare_min_vs_max_year_revenue": first_against_last_year,
    },
    key=MONTH_KEY,
)

"""Approximate order value quantiles from KLL sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import with_dimension_attributes
from tillhouse.functions.money import MONEY_TYPE

# This sketch size gives a rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2048
QUANTILES = {"p50_check": 0.5, "p90_check": 0.9, "p99_check": 0.99}


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per store country and year.

    The sketches store integer cents, so each estimate is an actual order value from the data.
    """
    order_values = sales.selectExpr(
        "store_name",
        "year(sale_date) AS cal_year",
        "bigint(sale_total_price * 100) AS cents",
    )
    sketches = (
        with_dimension_attributes(order_values, sales, "store_name", "store_country")
        .groupBy("store_country", "cal_year")
        .agg(
            F.count("*").alias("order_count"),
            F.expr(f"kll_sketch_agg_bigint(cents, {SKETCH_SIZE}) AS sketch"),
        )
    )
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {MONEY_TYPE}) AS {name}"
        for name, rank in QUANTILES.items()
    ]
    return sketches.selectExpr(
        "store_country", "cal_year", "order_count", *quantile_exprs
    )

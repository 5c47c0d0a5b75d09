"""Forecast monthly revenue per category using a linear trend and yearly seasonality."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.modelled import aggregate_by_category_month
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import as_money
from tillhouse.scratch import materialize

TEST_MONTHS = 3
# Ridge penalties for the Fourier terms, keyed by cycles per year, in equivalent months of data.
WAVE_PENALTIES = {1: 0.5, 2: 24.0}
TREND_PENALTY = 0.5


def backtest_revenue(sales: DataFrame, test_months: int = TEST_MONTHS) -> DataFrame:
    """Forecast each category's last ``test_months`` months from the preceding months.

    All categories share one calendar, so their least-squares forecasts apply the same weights to
    past months. The weights depend only on the calendar, which lets a single aggregation fit every
    category. Months without sales count as zero revenue.
    """
    monthly_revenue = materialize(aggregate_by_category_month(sales))
    month_bounds = monthly_revenue.selectExpr(
        "zeroifnull(min(month))", "zeroifnull(max(month))"
    )
    [(first_month, last_month)] = month_bounds.collect()
    forecast_months = np.arange(last_month - test_months + 1, last_month + 1)
    weights = compute_forecast_weights(
        np.arange(first_month, forecast_months[0]), forecast_months
    )

    outcomes = []
    for month, month_weights in zip(forecast_months.tolist(), weights.tolist()):
        weight_array = F.from_json(F.lit(json.dumps(month_weights)), "array<double>")
        forecast = F.sum(
            F.col("revenue") * F.get(weight_array, F.col("month") - first_month)
        )
        actual = F.sum(F.when(F.col("month") == month, F.col("revenue")).otherwise(0))
        outcomes.append(
            F.struct(
                F.lit(month).alias("month"),
                actual.alias("actual_revenue"),
                F.coalesce(forecast, F.lit(0.0)).alias("forecast_revenue"),
            )
        )
    return (
        monthly_revenue.groupBy("product_category")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("product_category", F.inline("outcomes"))
        .select(
            "product_category",
            month_start("month").alias("sale_month"),
            as_money("actual_revenue"),
            F.round("forecast_revenue", 2).alias("forecast_revenue"),
        )
    )


def compute_forecast_weights(
    training_months: np.ndarray, forecast_months: np.ndarray
) -> np.ndarray:
    """Return a weight matrix with one row per forecast month and one column per training month.

    Ridge penalties shrink trend and seasonality when the history is too short to estimate them.
    """
    if not len(training_months):
        return np.zeros((len(forecast_months), 0))
    years = (
        np.concatenate([training_months, forecast_months]) - training_months.mean()
    ) / 12
    terms = [np.ones_like(years), years]
    penalties = [0.0, TREND_PENALTY]
    for harmonic, penalty in WAVE_PENALTIES.items():
        terms += [
            np.sin(2 * np.pi * harmonic * years),
            np.cos(2 * np.pi * harmonic * years),
        ]
        penalties += [penalty, penalty]
    x_train, x_forecast = np.split(np.column_stack(terms), [len(training_months)])
    return x_forecast @ np.linalg.solve(
        x_train.T @ x_train + np.diag(penalties), x_train.T
    )

"""Time-based train/test split for sales data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 180


def cutoff_date(sales: DataFrame, holdout_days: int) -> Column:
    """Return the last training date, ``holdout_days`` before the latest sale, as a constant."""
    [(latest_date,)] = sales.agg(F.max("sale_date")).collect()
    return F.date_sub(F.lit(latest_date).cast("date"), holdout_days)

"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def year_and_month(date_column: str = "sale_date") -> list[Column]:
    """Extract the ``cal_year`` and ``cal_month`` columns from a date."""
    return [
        F.year(date_column).alias("cal_year"),
        F.month(date_column).alias("cal_month"),
    ]


def month_number(date_column: str = "sale_date") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.expr(f"year({date_column}) * 12 + month({date_column}) - 1")


def month_start(month_index: str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.expr(
        f"make_date(CAST({month_index} div 12 AS int), {month_index} % 12 + 1, 1)"
    )


def utc_hour(timestamp_column: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_seconds = F.unix_seconds(timestamp_column)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_HOUR))
    )


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_column) / SECONDS_PER_DAY).cast("int")
    )

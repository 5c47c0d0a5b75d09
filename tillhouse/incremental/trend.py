"""Update the monthly trend incrementally, restating past months for late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.functions.money import MONEY_TYPE, money_average
from tillhouse.marts import periods
from tillhouse.scratch import materialize
from tillhouse.sources import feed
from tillhouse.store import Store, Table

_MONTH_COLUMNS = list(periods.MONTH_KEY)
_MONTH_PARTITIONING = {name: name for name in _MONTH_COLUMNS}

# The two ``added_*`` columns track the feed's contribution to each month's totals.
MONTHLY_TREND = Table(
    "reports",
    "monthly_trend",
    {**periods.TREND_COLUMNS, "added_orders": "bigint", "added_revenue": MONEY_TYPE},
    partitions=_MONTH_PARTITIONING,
)
# Log of applied messages, used to detect redeliveries.
TREND_MESSAGES = Table(
    "reports",
    "monthly_trend_messages",
    {
        "cal_year": "int",
        "cal_month": "int",
        "message_id": "bigint",
        "sale_total_price": MONEY_TYPE,
    },
    partitions=_MONTH_PARTITIONING,
)


def write_trend(store: Store, sales: DataFrame) -> None:
    """Rebuild the trend from ``sales`` and clear the log of applied messages."""
    trend = periods.monthly_trend(periods.rollup_sales(sales))
    store.replace(
        MONTHLY_TREND, trend.selectExpr("*", "0 AS added_orders", "0 AS added_revenue")
    )
    store.replace(TREND_MESSAGES, TREND_MESSAGES.empty(store.spark))


def refresh_trend(store: Store, delivery: DataFrame) -> DataFrame:
    """Apply a delivery's valid messages to the trend and return the full stored trend.

    Messages are logged first, then the delivery's months are reconciled with the log. If a run
    fails between the two steps, the next run recovers. Other month partitions are neither read nor
    rewritten.
    """
    sales = feed.get_unique_valid_sales(delivery, "sale_date", "sale_total_price")
    messages = materialize(
        sales.select(*year_and_month(), "message_id", "sale_total_price")
    )
    applied_messages = store.read_partitions_of(TREND_MESSAGES, messages)
    new_messages = messages.join(applied_messages, "message_id", "left_anti")
    store.append(TREND_MESSAGES, new_messages.hint("rebalance", *_MONTH_COLUMNS))

    feed_totals = (
        store.read_partitions_of(TREND_MESSAGES, messages)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("feed_orders"),
            F.sum("sale_total_price").alias("feed_revenue"),
        )
    )
    updated_months = (
        feed_totals.join(
            store.read_partitions_of(MONTHLY_TREND, messages), _MONTH_COLUMNS, "left"
        )
        .filter("NOT feed_orders <=> added_orders")
        .selectExpr(
            *_MONTH_COLUMNS,
            "coalesce(revenue - added_revenue, 0) + feed_revenue AS revenue",
            "coalesce(order_count - added_orders, 0) + feed_orders AS order_count",
            "feed_orders AS added_orders",
            "feed_revenue AS added_revenue",
        )
        .withColumn("avg_order_value", money_average("revenue", "order_count"))
    )
    store.replace_partitions(MONTHLY_TREND, updated_months)
    return store.read(MONTHLY_TREND).drop("added_revenue")

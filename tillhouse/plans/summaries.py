"""Summary metrics for a rebuild, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.functions.money import MONEY_TYPE, as_money
from tillhouse.marts import periods
from tillhouse.marts.catalog import MARTS, REPORT_TABLES
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.stacking import union_with_labels
from tillhouse.plans.rebuild import WAREHOUSE_TABLES
from tillhouse.sources.csv_loads import SOURCE_TEXT, SOURCE_TYPED
from tillhouse.store import Store, Table
from tillhouse.warehouse.dimensions import CHILD_DIMENSIONS, Dimension
from tillhouse.warehouse.fact import FACT, FACT_DIMENSIONS
from tillhouse.warehouse.staging import STAGING

REBUILT_TABLES = (*WAREHOUSE_TABLES, *REPORT_TABLES)
LOADED_AND_REBUILT_TABLES = (SOURCE_TYPED, SOURCE_TEXT, *REBUILT_TABLES)

_NULL_AMOUNT = f"CAST(NULL AS {MONEY_TYPE})"
# Per-table expressions that sum to total sales revenue.
_AMOUNT_EXPRS = {
    STAGING: "sale_total_price",
    FACT: "total_price",
    periods.MART.table: "IF(report_section = 'yearly_trend', revenue, NULL)",
}
# The dimensions that each table references by foreign key.
_REFERENCED_DIMENSIONS = {
    FACT: FACT_DIMENSIONS,
    **{child.table: (child.parent,) for child in CHILD_DIMENSIONS},
}


def table_summary(store: Store, tables: Sequence[Table] = REBUILT_TABLES) -> DataFrame:
    """Return each table's row count, plus total revenue for staging, fact and the time report."""
    totals = {
        table.name: store.read(table).selectExpr(
            "count(*) AS row_count",
            f"sum({_AMOUNT_EXPRS.get(table, _NULL_AMOUNT)}) AS revenue",
        )
        for table in tables
    }
    return union_with_labels("table_name", totals).withColumn(
        "revenue", as_money("revenue")
    )


def warehouse_summary(store: Store) -> DataFrame:
    """Return the row count, max id, orphan row count and revenue of each warehouse table.

    In a valid warehouse ``max_id`` equals ``row_count`` and there are no orphans. The distinct
    foreign keys are checked first, so fact rows are joined only if a dangling key exists.
    """
    has_orphans = not _find_dangling_foreign_keys(store).isEmpty()
    totals = {}
    for table in WAREHOUSE_TABLES:
        dimensions = _REFERENCED_DIMENSIONS.get(table, ()) if has_orphans else ()
        id_expr = (
            "CAST(NULL AS bigint)" if table is STAGING else next(iter(table.columns))
        )
        totals[table.name] = _flag_orphans(store, table, dimensions).selectExpr(
            "count(*) AS row_count",
            f"max({id_expr}) AS max_id",
            "count_if(is_orphan) AS orphan_rows",
            f"sum({_AMOUNT_EXPRS.get(table, _NULL_AMOUNT)}) AS revenue",
        )
    return union_with_labels("table_name", totals).withColumn(
        "revenue", as_money("revenue")
    )


def section_summary(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return row count, revenue and max rank per section; ``read_table`` loads each report."""
    reports = {}
    for mart in MARTS:
        rank = (
            "rank_in_section"
            if "rank_in_section" in mart.table.columns
            else "CAST(NULL AS int)"
        )
        reports[mart.table.name] = read_table(mart.table).selectExpr(
            "report_section",
            f"{mart.revenue_column or _NULL_AMOUNT} AS revenue",
            f"{rank} AS rank",
        )
    return (
        union_with_labels("table_name", reports)
        .groupBy("table_name", "report_section")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.max("rank").alias("max_rank"),
        )
        .withColumn("revenue", as_money("revenue"))
    )


def sale_ids_by_month(store: Store) -> DataFrame:
    """Return each month's fact row count and id range, with its revenue from the time report.

    Missing or duplicate rows, such as from an incorrectly resumed run, show up as an id range that
    doesn't match the count or isn't contiguous with the previous month.
    """
    monthly = (
        store.read(FACT)
        .groupBy(*year_and_month())
        .agg(
            F.count("*").alias("order_count"),
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
        )
    )
    trend = store.read(periods.MART.table).filter("report_section = 'monthly_trend'")
    return monthly.join(
        trend.select(*periods.MONTH_KEY, "revenue"), list(periods.MONTH_KEY), "full"
    )


def _find_dangling_foreign_keys(store: Store) -> DataFrame:
    """Return the column (``link``) and value (``id``) of each foreign key with no dimension row."""
    foreign_keys = [
        store.read(table).unpivot(
            [], [dimension.id_column for dimension in dimensions], "link", "id"
        )
        for table, dimensions in _REFERENCED_DIMENSIONS.items()
    ]
    primary_keys = {
        dimension.id_column: store.read(dimension.table)
        .select(dimension.id_column)
        .toDF("id")
        for dimension in dict.fromkeys(chain(*_REFERENCED_DIMENSIONS.values()))
    }
    distinct_keys = reduce(DataFrame.union, foreign_keys).distinct()
    return distinct_keys.join(
        union_with_labels("link", primary_keys), ["link", "id"], "left_anti"
    )


def _flag_orphans(
    store: Store, table: Table, dimensions: Sequence[Dimension]
) -> DataFrame:
    df = base_df = store.read(table).withColumn("is_orphan", F.lit(False))
    for dimension in dimensions:
        ids = store.read(dimension.table).selectExpr(
            dimension.id_column, "true AS found"
        )
        df = join_lookup(df, ids, [dimension.id_column], "left", keys_from=base_df)
        df = df.withColumn("is_orphan", F.expr("is_orphan OR found IS NULL")).drop(
            "found"
        )
    return df

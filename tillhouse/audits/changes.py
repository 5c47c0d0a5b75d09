"""Diff two report builds so that changes can be reviewed before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, as_money
from tillhouse.marts.catalog import MARTS
from tillhouse.marts.mart import Mart
from tillhouse.operators.stacking import union_with_labels
from tillhouse.store import Store


def diff_reports(old_store: Store, new_store: Store) -> DataFrame:
    """Summarize added, removed, changed and unchanged rows and revenue change per report section.

    Rows are matched on their mart's key. A product whose rank changes within a top-N list counts
    as changed, while one that moves to another category counts as removed and added.
    ``revenue_change`` is null for sections without revenue.
    """
    tables = {
        mart.table.name: union_with_labels(
            "build",
            {
                "old": _read_normalized_report(old_store, mart),
                "new": _read_normalized_report(new_store, mart),
            },
        )
        for mart in MARTS
    }
    return (
        union_with_labels("table_name", tables)
        .groupBy("table_name", "report_section", "subject")
        .agg(
            F.expr("max(IF(build = 'old', content, NULL)) AS old"),
            F.expr("max(IF(build = 'new', content, NULL)) AS new"),
            F.expr("sum(IF(build = 'new', revenue, -revenue)) AS revenue_change"),
        )
        .groupBy("table_name", "report_section")
        .agg(
            F.expr("count_if(old IS NULL) AS added_rows"),
            F.expr("count_if(new IS NULL) AS removed_rows"),
            F.expr("count_if(old != new) AS changed_rows"),
            F.expr("count_if(old = new) AS unchanged_rows"),
            F.expr("sum(revenue_change) AS revenue_change"),
        )
        .withColumn("revenue_change", as_money("revenue_change"))
    )


def _read_normalized_report(store: Store, mart: Mart) -> DataFrame:
    """Read a report into a comparison schema shared by all six marts."""
    # Cast doubles to float to ignore rounding differences caused by summation order.
    value_exprs = [
        f"float({name}) AS {name}" if data_type == "double" else name
        for name, data_type in mart.table.columns.items()
    ]
    return store.read(mart.table).selectExpr(
        "report_section",
        f"to_json(struct({', '.join(mart.key)})) AS subject",
        f"to_json(struct({', '.join(value_exprs)})) AS content",
        f"CAST({mart.revenue_column or 'NULL'} AS {MONEY_TYPE}) AS revenue",
    )

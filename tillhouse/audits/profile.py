"""Profile the columns of the raw sources and count the values that would fail a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.stacking import union_with_labels
from tillhouse.sources.columns import MANDATORY_COLUMNS, SALE_COLUMNS
from tillhouse.sources.faults import text_sale_errors_sql, typed_sale_errors_sql
from tillhouse.sources.sales import Sources


def profile_columns(sources: Sources) -> DataFrame:
    """Return row, null, blank and exact distinct counts and max length per source and column.

    Values are not normalized, so '7' and '07' are distinct. An empty source yields zero counts.
    """
    return union_with_labels(
        "source",
        {
            "typed": _profile_source(sources.typed),
            "text": _profile_source(sources.text),
        },
    )


def count_constraint_violations(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, malformed and overflowing values per source and mandatory column.

    A rebuild fails on the first invalid value; this counts all of them up front in a single pass.
    ``source_dfs`` maps each source name to its raw DataFrame, either typed or all-string.
    """
    error_dfs = {}
    for source, df in source_dfs.items():
        is_text = dict(df.dtypes)["sale_date"] == "string"
        errors_sql = text_sale_errors_sql() if is_text else typed_sale_errors_sql()
        error_dfs[source] = df.selectExpr(f"{errors_sql} AS faults")
    # Pre-aggregate rows with identical errors before exploding to one row per column.
    error_counts_df = (
        union_with_labels("source", error_dfs).groupBy("source", "faults").count()
    )
    count_exprs = [
        F.expr(f"sum(IF(fault = '{error_type}', count, 0)) AS {error_type}_count")
        for error_type in ("null", "malformed", "overflow")
    ]
    return (
        error_counts_df.withColumn(
            "column_name", F.explode(F.lit(list(MANDATORY_COLUMNS)))
        )
        .withColumn(
            "fault", F.expr("try_element_at(map_from_entries(faults), column_name)")
        )
        .groupBy("source", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            *count_exprs,
            F.expr("count(fault) = 0 AS ok"),
        )
    )


def _profile_source(df: DataFrame) -> DataFrame:
    casts_sql = ", ".join(f"CAST({name} AS string)" for name in SALE_COLUMNS)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (column_no, value)"
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholder_df = df.sparkSession.range(len(SALE_COLUMNS), numPartitions=1)
    value_counts_df = unpivoted_df.groupBy("column_no", "value").count()

    dtypes = dict(df.dtypes)
    fields_sql = ", ".join(
        f"('{name}' AS name, '{dtypes[name]}' AS kind)" for name in SALE_COLUMNS
    )
    field_sql = f"array({fields_sql})[column_no]"
    return (
        value_counts_df.union(placeholder_df.selectExpr("int(id)", "NULL", "0"))
        .groupBy("column_no")
        .agg(
            F.expr(f"{field_sql}.name AS column_name"),
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(trim(value) = '', count, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                f"IF({field_sql}.kind = 'string', max(length(value)), NULL) AS max_length"
            ),
        )
        .drop("column_no")
    )

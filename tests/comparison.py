"""Compare Spark results against equivalent SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plain_sql import statement

TABLES = ("shop_typed", "shop_text", "csv_typed", "csv_text", "shop_feed")
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str):
    """Return a DuckDB connection with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def sql_rows(data_dir: str, query_name: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB and return rows of the selected columns."""
    connection = connect(data_dir)
    return connection.sql(f"SELECT {columns} FROM ({statement(query_name)})").fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    connection = connect(data_dir)
    expected = connection.sql(sql)
    types = [str(sql_type).lower() for sql_type in expected.types]
    expected_dtypes = zip(
        expected.columns, [_SPARK_TYPE_NAMES.get(name, name) for name in types]
    )
    assert result.dtypes == list(expected_dtypes)
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to UTC."""
    return _sort_rows(tuple(_to_utc(value) for value in row) for row in df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value

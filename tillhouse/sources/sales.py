"""The two sales sources, one typed and one all-string, and their union."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.casts import checked_cast
from tillhouse.functions.parsing import blank_to_null, parse_or_fail
from tillhouse.sources.columns import (
    NATURAL_KEYS,
    OPTIONAL_COLUMNS,
    PARSED_COLUMNS,
    SALE_COLUMNS,
    STAGING_COLUMNS,
    TEXT_COLUMNS,
)
from tillhouse.store import to_ddl


@dataclass(frozen=True)
class Sources:
    """Raw DataFrames for the typed and all-string sources, regardless of storage location."""

    typed: DataFrame
    text: DataFrame

    def sales(self, columns: Mapping[str, str] = SALE_COLUMNS) -> DataFrame:
        """Union both sources, keeping duplicates, with a ``source`` column of 'typed' or 'text'.

        A malformed or overflowing value fails the job, but only if the job uses its column: Spark
        prunes unused columns along with their conversions.
        """
        actual_types = dict(self.typed.dtypes)
        cast_exprs = [
            (
                name
                if actual_types[name] == sql_type
                else f"{checked_cast(name, sql_type)} AS {name}"
            )
            for name, sql_type in columns.items()
        ]
        typed = self.typed.selectExpr("'typed' AS source", *cast_exprs)
        return typed.union(
            self.text.selectExpr("'text' AS source", *conversion_exprs(columns))
        )

    def staged(self) -> DataFrame:
        """Return ``sales`` cast to the staging table's wider numeric types."""
        return self.sales(STAGING_COLUMNS)


def conversion_exprs(
    columns: Mapping[str, str], parse: Callable[[str, str], str] = parse_or_fail
) -> list[str]:
    """Build SQL expressions that convert all-string sale columns to the given types.

    Numbers and dates are parsed, and blank optional columns become null. Other strings are left
    unchanged, so an empty store name counts as a distinct store.
    """
    select_exprs = []
    for name, sql_type in columns.items():
        if name in PARSED_COLUMNS:
            select_exprs.append(f"{parse(name, sql_type)} AS {name}")
        elif name in OPTIONAL_COLUMNS:
            select_exprs.append(f"{blank_to_null(name)} AS {name}")
        else:
            select_exprs.append(name)
    return select_exprs


def natural_keys(
    sales: DataFrame, dimensions: Iterable[str] = NATURAL_KEYS
) -> DataFrame:
    """Unpivot each sale into one (``dimension``, ``natural_key``) row per dimension."""
    key_structs = [
        f"struct('{dimension}' AS dimension, {NATURAL_KEYS[dimension]} AS natural_key)"
        for dimension in dimensions
    ]
    return sales.selectExpr(f"inline(array({', '.join(key_structs)}))")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read ``shop_typed.parquet`` and ``shop_text.parquet`` with their declared schemas."""
    return Sources(
        typed=spark.read.schema(to_ddl(SALE_COLUMNS)).parquet(
            f"{data_dir}/shop_typed.parquet"
        ),
        text=spark.read.schema(to_ddl(TEXT_COLUMNS)).parquet(
            f"{data_dir}/shop_text.parquet"
        ),
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the sales from both Parquet sources in ``data_dir``."""
    return read_sources(spark, data_dir).sales()

"""Union DataFrames with different schemas into one table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, with their keys in ``label_col``; missing columns are null."""
    labelled = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )

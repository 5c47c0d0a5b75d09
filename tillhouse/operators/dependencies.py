"""Measure functional dependencies between candidate keys and the other columns of a table.

Grouping by (key, column, value) would shuffle one row per cell and candidate key. Instead, each row
is bit-packed and shuffled once per candidate key, into partitions of bounded size. Columns that
depend on the same key share one code during the shuffle. Non-skewed keys are evaluated within
their partition, one key at a time. Hot keys are salted, and only their partial value counts are
merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bundles import Bundles
from tillhouse.operators.codes import BitField, pack_codes
from tillhouse.operators.skew import HotKeys
from tillhouse.session import partitions_for

ROWS_PER_TASK = 400_000
GROUPING_SAMPLE_ROWS = 20_000
# A column counts as dependent on a key if it varies for at most this share of repeated key values.
MAX_VARYING_SHARE = 0.3

_KEY_COLUMNS = ["key_no", "key_value"]
# Longest run in sorted ``codes``: increment ``run`` when a code equals the one ``run`` places back.
_MODE_COUNT_SQL = """IF(codes[0] = element_at(codes, -1), size(codes), aggregate(
    sequence(1, size(codes) - 1), 1, (run, at) -> IF(codes[at] = codes[at - run], run + 1, run)
))"""


def scan_functional_dependencies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count functional dependency violations between each key and every other column.

    ``conflicting_keys`` counts the key values that map to multiple values of the column, and
    ``deviating_rows`` counts the rows that differ from their key's most frequent value. Null counts
    as a value. Both are 0 if and only if the key determines the column.
    """
    packed, bit_fields = pack_codes(rows)
    key_codes = ", ".join(bit_fields[rows.columns.index(key)].code for key in keys)
    with_keys = packed.selectExpr(f"array({key_codes}) AS key_values", "*")
    row_count = packed.count()
    sample = with_keys.sample(
        GROUPING_SAMPLE_ROWS / max(row_count, GROUPING_SAMPLE_ROWS), seed=0
    )
    bundles = Bundles(
        packed, bit_fields, _group_columns_by_key(_explode_keys(sample), bit_fields)
    )

    num_partitions = partitions_for(
        rows.sparkSession, row_count * len(keys), ROWS_PER_TASK
    )
    hot_keys = HotKeys(
        _explode_keys(with_keys), _KEY_COLUMNS, partitions=num_partitions
    )
    salted = hot_keys.split(_explode_keys(bundles.shorten(with_keys)))

    non_skewed = (
        salted.filter("_salt = 0")
        .drop("_salt")
        .repartition(num_partitions, *_KEY_COLUMNS)
    )
    skewed = salted.filter("_salt > 0").repartition(
        num_partitions, *_KEY_COLUMNS, "_salt"
    )
    return (
        _mode_counts_by_sorting(bundles.restore(non_skewed), bundles.places)
        .unionByName(
            _mode_counts_by_aggregation(bundles.restore(skewed), bundles.places)
        )
        .groupBy("key_no", "column_no")
        .agg(
            F.expr("count(*) AS key_count"),
            F.expr("count_if(total > commonest) AS conflicting_keys"),
            F.expr("sum(total - commonest) AS deviating_rows"),
        )
        .select(
            F.lit(list(keys))[F.col("key_no")].alias("key_column"),
            F.lit(rows.columns)[F.col("column_no")].alias("column_name"),
            "key_count",
            "conflicting_keys",
            "deviating_rows",
        )
        .filter("key_column != column_name")
    )


def _explode_keys(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "posexplode(key_values) AS (key_no, key_value)", "* EXCEPT (key_values)"
    )


def _group_columns_by_key(
    keyed: DataFrame, bit_fields: Sequence[BitField]
) -> list[list[int]]:
    """Return the indices of dependent columns, grouped by the key that best determines them."""
    groups = (
        _mode_counts_by_sorting(keyed.repartition(*_KEY_COLUMNS), bit_fields)
        .filter("total > 1")
        .groupBy("key_no", "column_no")
        .agg(
            F.expr("avg(int(total > commonest)) AS varying"),
            F.expr("sum(total) AS repeats"),
        )
        .filter(F.col("varying") <= MAX_VARYING_SHARE)
        .groupBy("column_no")
        .agg(F.expr("min_by(key_no, struct(varying, -repeats, key_no)) AS key_no"))
        .groupBy("key_no")
        .agg(F.expr("sort_array(collect_list(column_no)) AS columns"))
    )
    return sorted(group.columns for group in groups.collect())


def _mode_counts_by_sorting(
    keyed: DataFrame, bit_fields: Sequence[BitField]
) -> DataFrame:
    """Return the row count (``total``) and mode count (``commonest``) per key value and column."""
    word_cols = dict.fromkeys(field.word for field in bit_fields)
    groups = keyed.groupBy(*_KEY_COLUMNS).agg(
        *[F.collect_list(word).alias(word) for word in word_cols]
    )
    column_structs = ", ".join(
        f"struct({column_index} AS column_no, {word} AS words, {shift} AS shift, {mask}L AS mask)"
        for column_index, (word, shift, mask) in enumerate(bit_fields)
    )
    codes_expr = "sort_array(transform(words, word -> shiftrightunsigned(word, shift) & mask)) AS codes"
    return (
        groups.selectExpr("key_no", f"inline(array({column_structs}))")
        .selectExpr("key_no", "column_no", codes_expr)
        .selectExpr(
            "key_no",
            "column_no",
            "size(codes) AS total",
            f"{_MODE_COUNT_SQL} AS commonest",
        )
    )


def _mode_counts_by_aggregation(
    keyed: DataFrame, bit_fields: Sequence[BitField]
) -> DataFrame:
    """Return row counts and mode counts for key values that span multiple partitions."""
    cells_expr = f"posexplode(array({', '.join(field.code for field in bit_fields)})) AS (column_no, code)"
    value_counts = (
        keyed.selectExpr(*_KEY_COLUMNS, cells_expr)
        .groupBy(*_KEY_COLUMNS, "column_no", "code")
        .count()
    )
    return (
        value_counts.groupBy(*_KEY_COLUMNS, "column_no")
        .agg(F.sum("count").alias("total"), F.max("count").alias("commonest"))
        .drop("key_value")
    )

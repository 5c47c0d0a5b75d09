"""Infer a snowflake schema for a denormalized table from its functional dependencies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tillhouse.functions.ratios import safe_divide
from tillhouse.operators.dependencies import scan_functional_dependencies
from tillhouse.scratch import materialize

# Attributes such as addresses and prices change over time, so allow approximate dependencies.
MIN_STRENGTH = 0.6
# A finer-grained key always scores slightly higher, so it must beat a coarser key by this margin.
FINER_KEY_MARGIN = 0.03
# Column name suffixes that mark a candidate key, in priority order.
IDENTIFYING_WORDS = ("name", "email", "code", "key", "id")
# Prefer a higher-priority column if it has at least this fraction of the highest cardinality.
CARDINALITY_MARGIN = 0.9

_NO_KEY = "_no_key"


def infer_star_schema(df: DataFrame, fact_name: str = "fact_sales") -> DataFrame:
    """Assign each column of ``df`` a table and a role, with supporting statistics.

    Entities and their keys are inferred from column names; functional dependencies determine
    their attributes. ``strength`` is the fraction of a column's variation explained by a key: 1 if
    the key determines it, 0 if the key predicts it no better than the column's mode. Columns with
    no sufficiently strong key stay in the fact table.

    Roles are 'natural_key', 'attribute' and 'link' (foreign key) in dimensions, and 'link', 'date',
    'measure' and 'degenerate' (pass-through ids and text) in the fact table. ``refers_to`` is the
    table referenced by a foreign key, or by a composite key column inherited from a parent (for
    example, a pet's key includes its owner's).
    """
    entity_keys = find_candidate_keys(df)
    parent_keys = {
        key: entity_keys[_get_entity_prefix(entity)]
        for entity, key in entity_keys.items()
        if _get_entity_prefix(entity) in entity_keys
    }
    table_by_key = {key: f"dim_{entity}" for entity, key in entity_keys.items()}

    # A child entity is identified by a composite key that includes its parent's key.
    composite_keys = {
        key: F.to_json(F.array(parent_key, key))
        for key, parent_key in parent_keys.items()
    }
    scan_input_df = df.withColumns({**composite_keys, _NO_KEY: F.lit("")})
    dependencies_df = materialize(
        scan_functional_dependencies(scan_input_df, [*table_by_key, _NO_KEY])
    )
    dependencies_df = dependencies_df.filter(F.col("column_name") != _NO_KEY)
    baseline_df = dependencies_df.filter(F.col("key_column") == _NO_KEY).select(
        "column_name", F.col("deviating_rows").alias("variation")
    )
    key_stats_df = dependencies_df.filter(F.col("key_column") != _NO_KEY)
    cardinality_df = key_stats_df.selectExpr(
        "key_column AS column_name", "key_count AS member_count"
    ).distinct()
    assignments_df = _assign_columns_to_keys(
        key_stats_df.join(baseline_df, "column_name").join(
            cardinality_df, "column_name", "left"
        )
    )

    is_key = F.col("column_name").isin(list(table_by_key))
    fact_role = _map_values(
        "column_name", {field.name: _infer_fact_role(field) for field in df.schema}
    )
    key_or_unassigned_df = baseline_df.join(
        assignments_df, "column_name", "left"
    ).filter(is_key | F.isnull("key_column"))
    fact_columns_df = key_or_unassigned_df.select(
        F.lit(fact_name).alias("table_name"),
        "column_name",
        F.when(is_key, "link").otherwise(fact_role).alias("role"),
    )
    key_columns_df = cardinality_df.select(
        _map_values("column_name", table_by_key).alias("table_name"),
        "*",
        F.lit("natural_key").alias("role"),
    )
    is_parent_key = F.col("column_name") == _map_values("key_column", parent_keys)
    dimension_role = (
        F.when(is_parent_key, "natural_key").when(is_key, "link").otherwise("attribute")
    )
    dimension_columns_df = assignments_df.select(
        _map_values("key_column", table_by_key).alias("table_name"),
        "column_name",
        dimension_role.alias("role"),
        "strength",
    )
    return (
        fact_columns_df.unionByName(key_columns_df, allowMissingColumns=True)
        .unionByName(dimension_columns_df, allowMissingColumns=True)
        .withColumn(
            "refers_to",
            F.nullif(_map_values("column_name", table_by_key), F.col("table_name")),
        )
        .select(
            "table_name", "column_name", "role", "refers_to", "member_count", "strength"
        )
    )


def find_candidate_keys(df: DataFrame) -> dict[str, str]:
    """Map each entity to a non-null string identifier column with near-maximum cardinality.

    An entity is a prefix shared by several column names, such as 'store' in ``store_name``.
    """
    candidates = [
        field.name
        for suffix in IDENTIFYING_WORDS
        for field in df.schema
        if isinstance(field.dataType, StringType)
        and field.name.endswith(f"_{suffix}")
        and sum(
            name.startswith(f"{_get_entity_prefix(field.name)}_") for name in df.columns
        )
        > 1
    ]
    if not candidates:
        return {}
    cardinality_template = (
        "IF(count({0}) = count(*), hll_sketch_estimate(hll_sketch_agg({0})), 0) AS {0}"
    )
    [cardinalities] = df.selectExpr(
        *map(cardinality_template.format, candidates)
    ).collect()

    candidates_by_entity: dict[str, list[str]] = {}
    for name in candidates:
        if cardinalities[name] > 1:
            candidates_by_entity.setdefault(_get_entity_prefix(name), []).append(name)
    entity_keys = {}
    for entity, names in candidates_by_entity.items():
        min_cardinality = CARDINALITY_MARGIN * max(
            cardinalities[name] for name in names
        )
        entity_keys[entity] = next(
            name for name in names if cardinalities[name] >= min_cardinality
        )
    return entity_keys


def _assign_columns_to_keys(dependencies_df: DataFrame) -> DataFrame:
    """Assign each column to its best key, if any. A key can only go to a higher-cardinality key.

    Among keys that meet ``MIN_STRENGTH``, prefer one whose entity prefix matches the column name,
    then the lowest-cardinality key within ``FINER_KEY_MARGIN`` of the highest strength.
    """
    candidates_df = dependencies_df.withColumn(
        "strength", 1 - safe_divide("deviating_rows", "variation")
    ).filter(f"strength >= {MIN_STRENGTH} AND key_count > coalesce(member_count, 0)")
    prefix_sql = "regexp_extract(key_column, '.*_', 0)"
    sort_key_sql = f"""struct(
        IF(startswith(column_name, {prefix_sql}), -length({prefix_sql}), 0) AS by_name,
        strength < max(strength) OVER (PARTITION BY column_name) - {FINER_KEY_MARGIN} AS lags,
        key_count, key_column, strength
    ) AS owner"""
    grouped_candidates = candidates_df.selectExpr("column_name", sort_key_sql).groupBy(
        "column_name"
    )
    return grouped_candidates.agg(F.min("owner").alias("owner")).select(
        "column_name", "owner.key_column", "owner.strength"
    )


def _get_entity_prefix(name: str) -> str:
    return name.rpartition("_")[0]


def _map_values(column: str, mapping: Mapping[str, str]) -> Column:
    lookup_map = F.create_map(
        *[F.lit(text) for pair in mapping.items() for text in pair]
    )
    return F.try_element_at(lookup_map.cast("map<string,string>"), F.col(column))


def _infer_fact_role(field: StructField) -> str:
    if isinstance(field.dataType, (DateType, TimestampType)):
        return "date"
    is_id = field.name == "id" or field.name.endswith("_id")
    return (
        "measure"
        if isinstance(field.dataType, NumericType) and not is_id
        else "degenerate"
    )

"""Reduce the shuffle size of packed rows by dictionary-encoding correlated columns.

A store's name, address and phone have few distinct combinations, yet each has its own code whose
bit width grows as stores are added. Such a bundle of columns is shuffled as a single combination
ID and decoded with a broadcast lookup table. That table covers the combinations of all rows, so
the choice of bundles affects shuffle size but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.codes import BitField, packed_word_exprs, allocate_bit_fields
from tillhouse.scratch import materialize

MAX_COMBINATIONS = 1_000_000
MIN_ROWS_PER_COMBINATION = 10


class _Bundle(NamedTuple):
    """A column group whose ``table`` maps packed ``words`` to an ID in the column ``name``."""

    name: str
    places: dict[int, BitField]
    words: list[str]
    table: DataFrame
    combinations: int


class Bundles:
    """Dictionary encoder and decoder for column groups in ``packed`` rows.

    ``groups`` are disjoint lists of column indices. A group keeps its per-column codes if it has
    too many distinct combinations to broadcast, or too few rows per combination.
    """

    def __init__(
        self,
        packed: DataFrame,
        bit_fields: Sequence[BitField],
        groups: Sequence[Sequence[int]],
    ):
        self._bundles = map_concurrently(
            packed.sparkSession,
            lambda group: _build_bundle(packed, bit_fields, group),
            _select_groups_to_bundle(packed, bit_fields, groups),
        )
        bundled_fields = {
            i: field for bundle in self._bundles for i, field in bundle.places.items()
        }
        unbundled_indices = [
            i for i in range(len(bit_fields)) if i not in bundled_fields
        ]
        code_counts = {
            bit_fields[i].code: bit_fields[i].mask + 1 for i in unbundled_indices
        }
        code_counts |= {bundle.name: bundle.combinations for bundle in self._bundles}
        encoded_fields = allocate_bit_fields(list(code_counts.values()))
        decoded_fields = dict(zip(unbundled_indices, encoded_fields)) | bundled_fields

        self._long_words = {field.word for field in bit_fields}
        self._short_words = packed_word_exprs(list(code_counts), encoded_fields)
        self._numbers = encoded_fields[len(unbundled_indices) :]
        self.places = [decoded_fields[i] for i in range(len(bit_fields))]

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Repack ``rows`` with each bundle encoded as its ID, preserving non-packed columns."""
        passthrough_cols = [
            name for name in rows.columns if name not in self._long_words
        ]
        for bundle in self._bundles:
            join_keys = bundle.table.drop(bundle.name).columns
            rows = rows.selectExpr("*", *bundle.words).join(
                F.broadcast(bundle.table), join_keys, "left"
            )
        return rows.selectExpr(*passthrough_cols, *self._short_words)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode ``rows`` back to per-column codes, using the bit layout in ``self.places``."""
        for bundle, id_field in zip(self._bundles, self._numbers):
            rows = rows.withColumn(bundle.name, F.expr(id_field.code))
            rows = rows.join(F.broadcast(bundle.table), bundle.name, "left").drop(
                bundle.name
            )
        return rows


def _select_groups_to_bundle(
    packed: DataFrame, bit_fields: Sequence[BitField], groups: Sequence[Sequence[int]]
) -> list[Sequence[int]]:
    groups = [group for group in groups if len(group) > 1]
    if not groups:
        return []
    cardinality_exprs = [
        f"approx_count_distinct(xxhash64({', '.join(bit_fields[i].code for i in group)}))"
        for group in groups
    ]
    [(row_count, *cardinalities)] = packed.selectExpr(
        "count(*)", *cardinality_exprs
    ).collect()
    max_cardinality = min(MAX_COMBINATIONS, row_count / MIN_ROWS_PER_COMBINATION)
    return [
        group for group, count in zip(groups, cardinalities) if count <= max_cardinality
    ]


def _build_bundle(
    packed: DataFrame, bit_fields: Sequence[BitField], group: Sequence[int]
) -> _Bundle:
    name = f"bundle_{group[0]}"
    bundle_fields = allocate_bit_fields(
        [bit_fields[i].mask + 1 for i in group], prefix=f"{name}_word"
    )
    word_exprs = packed_word_exprs([bit_fields[i].code for i in group], bundle_fields)
    # Cardinality is known to be low, and a single partition makes the generated IDs consecutive.
    combinations = packed.selectExpr(*word_exprs).distinct().repartition(1)
    table = materialize(combinations.withColumn(name, F.monotonically_increasing_id()))
    return _Bundle(
        name, dict(zip(group, bundle_fields)), word_exprs, table, table.count()
    )

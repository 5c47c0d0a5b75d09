"""Encode and bit-pack wide rows for jobs that only need equality comparisons within a column.

Perfect hashing maps each value to a small integer without joining to the column's dictionary, which
may be as large as the table. A column's distinct values are hashed into buckets, and each bucket
gets a code range sized so that its hashes are distinct modulo that size. This is verified on all
values, so two values in a column share a code if and only if they are equal.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize
from tillhouse.session import tuned_for_wide_rows

WORD_BITS = 64
BUCKET_BITS = 10
NUM_BUCKETS = 1 << BUCKET_BITS
HASH_SEEDS = range(8)

# Try increasing range lengths until one is collision-free. Yields null if two hashes are equal.
_CANDIDATE_LENGTH_SQL = (
    "bigint(size(hashes) * greatest(1, size(hashes) / 16) * pow(1.15, step)) + step"
)
_RANGE_LENGTH_SQL = f"""aggregate(
    sequence(0, 99),
    bigint(NULL),
    (found, step) -> coalesce(found, IF(
        size(array_distinct(transform(hashes, each -> pmod(each, {_CANDIDATE_LENGTH_SQL})))) = size(hashes),
        {_CANDIDATE_LENGTH_SQL},
        NULL
    ))
)"""


class BitField(NamedTuple):
    """The location of a column's code within a packed row."""

    word: str
    shift: int
    mask: int

    @property
    def code(self) -> str:
        """The SQL expression that extracts the code from its packed word."""
        return f"(shiftrightunsigned({self.word}, {self.shift}) & {self.mask}L)"


def pack_codes(rows: DataFrame) -> tuple[DataFrame, list[BitField]]:
    """Return ``rows`` packed into checkpointed bigint columns, and each input column's bit field.

    Values are compared as strings, and null counts as a value. ``rows`` is scanned twice.
    """
    string_values = F.array([rows[name].cast("string") for name in rows.columns])
    cells = rows.select(string_values.alias("cells"))
    with tuned_for_wide_rows(rows.sparkSession):
        seed, lengths = _find_code_ranges(cells, len(rows.columns))
        lengths_by_column = [
            lengths[i : i + NUM_BUCKETS] for i in range(0, len(lengths), NUM_BUCKETS)
        ]
        offsets = [
            offset
            for col_lengths in lengths_by_column
            for offset in accumulate(col_lengths[:-1], initial=0)
        ]
        bit_fields = allocate_bit_fields(
            [sum(col_lengths) for col_lengths in lengths_by_column]
        )

        def encode_cell(cell: Column, column_index: Column) -> Column:
            hash_value = _hash(cell, seed)
            bucket = _bucket(hash_value, column_index)
            return _numbers(offsets)[bucket] + F.pmod(
                hash_value, _numbers(lengths)[bucket]
            )

        word_exprs = packed_word_exprs(
            [f"codes[{i}]" for i in range(len(bit_fields))], bit_fields
        )
        packed = cells.select(
            F.transform("cells", encode_cell).alias("codes")
        ).selectExpr(*word_exprs)
        return materialize(packed), bit_fields


def allocate_bit_fields(
    code_counts: Sequence[int], prefix: str = "word"
) -> list[BitField]:
    """Allocate each column a bit field in the first word with enough free bits (first fit)."""
    used_bits, bit_fields = [0] * len(code_counts), []
    for count in code_counts:
        bit_width = max(count - 1, 1).bit_length()
        word_index = next(
            i for i, used in enumerate(used_bits) if used + bit_width <= WORD_BITS
        )
        bit_fields.append(
            BitField(
                f"{prefix}_{word_index}", used_bits[word_index], (1 << bit_width) - 1
            )
        )
        used_bits[word_index] += bit_width
    return bit_fields


def packed_word_exprs(
    codes: Sequence[str], bit_fields: Sequence[BitField]
) -> list[str]:
    """Return aliased SQL expressions that pack the bigint ``codes`` into their bit fields."""
    terms_by_word: dict[str, list[str]] = {}
    for code, field in zip(codes, bit_fields):
        terms_by_word.setdefault(field.word, []).append(
            f"shiftleft({code}, {field.shift})"
        )
    return [f"{' | '.join(terms)} AS {word}" for word, terms in terms_by_word.items()]


def _find_code_ranges(cells: DataFrame, columns: int) -> tuple[int, list[int]]:
    """Return a collision-free hash seed and the length of each bucket's code range."""
    distinct_values = cells.select(
        F.posexplode("cells").alias("column_no", "value")
    ).distinct()
    for seed in HASH_SEEDS:
        hash_value = _hash(F.col("value"), seed)
        buckets = distinct_values.groupBy(
            _bucket(hash_value, F.col("column_no")).alias("bucket")
        )
        bucket_hashes = buckets.agg(F.collect_list(hash_value).alias("hashes"))
        lengths = dict(
            bucket_hashes.selectExpr(
                "bucket", f"{_RANGE_LENGTH_SQL} AS length"
            ).collect()
        )
        if None not in lengths.values():
            return seed, [
                lengths.get(bucket, 0) for bucket in range(columns * NUM_BUCKETS)
            ]
    raise RuntimeError("a column has too many distinct values for 64-bit codes")


def _hash(value: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), value)


def _bucket(hash_value: Column, column_index: Column) -> Column:
    return column_index * NUM_BUCKETS + F.shiftrightunsigned(
        hash_value, WORD_BITS - BUCKET_BITS
    ).cast("int")


def _numbers(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")

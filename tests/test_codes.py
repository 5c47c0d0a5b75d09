"""Tests that packed codes are compact and map one-to-one to the original values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.operators import codes
from tillhouse.operators.codes import pack_codes


def test_packs_long_strings_into_one_bigint_per_row_and_preserves_cardinality(spark):
    df = spark.range(60_000).selectExpr(
        "repeat('x', 200) || id % 30000 AS many",
        "nullif(repeat('y', id % 3), 'y') AS few",
        "1 one",
    )
    packed_df, bit_fields = pack_codes(df)
    assert packed_df.dtypes == [("word_0", "bigint")]
    unpacked_rows = packed_df.selectExpr(
        *[field.code for field in bit_fields]
    ).collect()
    assert [len(set(column)) for column in zip(*unpacked_rows)] == [30_000, 3, 1]
    assert (len(unpacked_rows), len(set(unpacked_rows))) == (60_000, 30_000)


def test_assigns_distinct_codes_despite_hash_collisions(frame, monkeypatch):
    original_hash = codes._hash
    monkeypatch.setattr(
        codes,
        "_hash",
        lambda text, seed: original_hash(text if seed else F.lit(0), seed),
    )
    packed_df, _ = pack_codes(frame([("a",), ("b",), ("b",)], "name string"))
    assert packed_df.distinct().count() == 2

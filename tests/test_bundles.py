"""Tests that correlated columns are shuffled as a single code and decoded losslessly."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tillhouse.operators import bundles
from tillhouse.operators.bundles import Bundles
from tillhouse.operators.codes import pack_codes
from tillhouse.operators.dependencies import scan_functional_dependencies


@pytest.fixture(scope="module")
def sales(spark):
    """Build sales for 500 stores, including one hot key and one null key.

    Each detail column is functionally dependent on the store, except in two rows.
    """
    detail_exprs = [
        f"CASE id WHEN {i} THEN NULL WHEN {1000 + i} THEN 'moved' ELSE store || '/{i}' END"
        f" AS detail_{i}"
        for i in range(16)
    ]
    stores_df = spark.range(30_000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 500), 7) AS store"
    )
    return stores_df.selectExpr("store", "id % 97 AS till", *detail_exprs)


def test_dependency_scan_shuffles_one_packed_word_and_counts_all_violations(
    sales, capsys
):
    scan_df = scan_functional_dependencies(sales, ["store", "till"])
    scan_df.explain("formatted")
    exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)\n"
    shuffled_columns = " ".join(re.findall(exchange_pattern, capsys.readouterr().out))
    assert set(re.findall(r"(\w*word_\d+|buf)#", shuffled_columns)) == {"word_0"}

    rows, expected = sales.collect(), []
    for key_index, key in enumerate(["store", "till"]):
        for column_index, column in enumerate(sales.columns):
            counts_by_key = defaultdict(Counter)
            for row in rows:
                counts_by_key[row[key_index]][row[column_index]] += 1
            violations = [
                counts.total() - max(counts.values())
                for counts in counts_by_key.values()
            ]
            if key != column:
                expected.append(
                    (
                        key,
                        column,
                        len(counts_by_key),
                        sum(map(bool, violations)),
                        sum(violations),
                    )
                )
    assert sorted(map(tuple, scan_df.collect())) == sorted(expected)


@pytest.mark.parametrize(("most", "words"), [(1000, 1), (100, 3)])
def test_codes_round_trip_with_and_without_broadcast(sales, monkeypatch, most, words):
    monkeypatch.setattr(bundles, "MAX_COMBINATIONS", most)
    packed_df, bit_fields = pack_codes(sales)
    column_bundles = Bundles(packed_df, bit_fields, [[0, *range(2, 18)]])
    compressed_df = column_bundles.shorten(packed_df)
    assert len(compressed_df.columns) == words

    expected_df = packed_df.selectExpr(*[field.code for field in bit_fields])
    restored_df = column_bundles.restore(compressed_df).selectExpr(
        *[field.code for field in column_bundles.places]
    )
    assert sorted(map(tuple, restored_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )

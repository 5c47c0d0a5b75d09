"""Synthetic text generators and brute-force reference implementations for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces   and a tail  ",
    "line\n \n\n  indented\r\nnext\n",
    "no\u00a0 break\u2003  em\u2029  é  ß \x85  x \x1c  y",
    "▁marker ▁▁ 漢字 😀😀 ﬁ \x00 \ufffd it's 'll",
    "<s> </s>  <|endoftext|>\n <|endoftext|> <unk> <0x0A>",
    " " * 40 + "deep" + " " * 17,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    rng, edited = random.Random(seed), list(words)
    for word in generate_words(seed + 10**6, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def find_component_roots(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component, comparing all pairs."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and has_edge(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def similar(one: set, other: set) -> bool:
    return bool(one) and 100 * len(one & other) >= 80 * len(one | other)


def assert_leading_columns_match_sql(
    result: DataFrame, sql: str, data_dir: str, table: str
) -> None:
    """Assert that the result's leading columns match the SQL query's column names and rows."""
    connection = duckdb.connect()
    path = Path(data_dir, f"{table}.parquet")
    files = path / "*.parquet" if path.is_dir() else path
    connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    expected = connection.sql(sql)
    assert result.columns[: len(expected.columns)] == list(expected.columns)
    assert_same_rows(
        collect_sorted_rows(result.select(*expected.columns)), expected.fetchall()
    )


def get_final_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

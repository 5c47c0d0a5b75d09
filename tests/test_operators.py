"""Tests for generic operators, covering brute-force equivalence and data skew handling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillhouse.operators import itemsets
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.dependencies import scan_functional_dependencies
from tillhouse.operators.lookup import Lookup, fits_broadcast, join_lookup
from tillhouse.operators.members import latest_per_key, aggregate_by_key
from tillhouse.operators.near_texts import pairs_within_one_edit
from tillhouse.operators.ordering import number_rows, with_running_totals
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.stacking import union_with_labels
from tillhouse.operators.totals import share_of_total
from tillhouse.session import session_settings

SKEWED_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a few have null keys."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 1001 != 0 THEN id % 500 END AS key"
    )
    return spark.range(0, SKEWED_ROWS, 1, 16).selectExpr("id", key_expr)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_follow_code_point_order_with_nulls_last(frame, as_if_large):
    names = [
        "",
        " a",
        "B",
        "a",
        "é",
        "Ａ",
        "🐕",
        *(f"n{number}" for number in range(300)),
    ]
    shuffled = random.Random(1).sample([*names, None], len(names) + 1)
    numbered_df = number_rows(
        frame([(name,) for name in shuffled], "name string"), ["name"], "id"
    )
    assert [
        row.name for row in sorted(numbered_df.collect(), key=lambda row: row.id)
    ] == [
        *sorted(names),
        None,
    ]


def test_duplicate_rows_get_consecutive_ids_across_partitions(skewed, as_if_large):
    offset = 2**40
    numbered_df = number_rows(skewed.select("key"), ["key"], "id", after=offset)
    id_stats_df = numbered_df.selectExpr(
        "min(id)", "max(id)", "count(DISTINCT id)", "max(IF(key = 0, id, 0))"
    )
    assert id_stats_df.first() == (
        offset + 1,
        offset + SKEWED_ROWS,
        SKEWED_ROWS,
        offset + SKEWED_ROWS // 2,
    )
    assert largest_task_share(numbered_df) < 0.25


def test_grouped_running_totals_accumulate_across_range_partitions(frame, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaaaaaabcddd"), position, rng.randint(-9, 9))
        for position in range(600)
    ]
    result_df = with_running_totals(
        frame(rows, "team string, position int, points int"),
        order_by=[F.desc("position")],
        sums={"points": "points"},
        within=["team"],
    )
    expected = [
        (
            *row,
            sum(
                points
                for team, position, points in rows
                if team == row[0] and position >= row[1]
            ),
            sum(points for team, _, points in rows if team == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS value")
    result_df = join_lookup(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


def test_lookup_reduces_skew_by_salting_only_hot_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(500).selectExpr("id AS key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(join_lookup(skewed, lookup_df, ["key"])) < 0.3
    assert [row.key for row in HotKeys(skewed, ["key"]).pieces.collect()] == [0]


def test_broadcast_check_uses_measured_size_not_file_size(spark, tmp_path):
    path = str(tmp_path / "compressible")
    spark.range(0, 2000, 1, 1).selectExpr(
        "id", "repeat('x', 1000) AS text"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.select("id"))


def test_large_lookup_is_prefiltered_only_for_small_key_sets(spark):
    lookup_df = spark.range(10_000).selectExpr("id", "-id AS value")
    keys_df = spark.range(9_998, 10_001)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        full_lookup = Lookup(lookup_df, ["id"])
        filtered_lookup = full_lookup.narrowed_to(keys_df)
        assert filtered_lookup.is_small and not full_lookup.is_small
        assert full_lookup.narrowed_to(lookup_df) is full_lookup
    expected = [(9_998, -9_998), (9_999, -9_999), (10_000, None)]
    assert_same_rows(filtered_lookup.join(keys_df, "left").collect(), expected)


def test_top_n_breaks_ties_by_name(frame):
    df = frame(
        [("x", "b", 5), ("x", "a", 5), ("x", "c", 9), ("y", "d", None), ("y", "e", -1)],
        "team string, name string, points int",
    )
    overall_df = rank_top_n(df, 2, by="points", ties="name").select(
        "rank_in_section", "name"
    )
    assert_same_rows(overall_df.collect(), [(1, "c"), (2, "a")])
    per_team_df = rank_top_n(df, 2, "points", "name", "place", ["team"]).select(
        "place", "name"
    )
    assert_same_rows(per_team_df.collect(), [(1, "c"), (2, "a"), (1, "e"), (2, "d")])


def test_aggregate_by_key_takes_column_minimums_and_latest_per_key_keeps_whole_row(
    frame,
):
    df = frame(
        [
            ("k", 1, "b", None),
            ("k", 2, "a", "z"),
            ("k", 3, "c", "y"),
            ("k", 4, "d", None),
        ],
        "key string, version int, city string, state string",
    )
    assert aggregate_by_key(df, ["key"], ["city", "state"]).collect() == [
        ("k", "a", "y")
    ]
    assert aggregate_by_key(df, ["key"], ["state"], {"sum": "version"}).collect() == [
        ("k", "y", 10)
    ]
    assert latest_per_key(df, ["key"], ["version"]).collect() == [("k", 4, "d", None)]


def test_union_labels_inputs_and_fills_missing_columns_with_null(frame):
    dfs_by_label = {
        "one": frame([(1,)], "a int"),
        "two": frame([("x", 2)], "b string, a int"),
    }
    assert_same_rows(
        union_with_labels("part", dfs_by_label).collect(),
        [("one", 1, None), ("two", 2, "x")],
    )


@pytest.mark.parametrize(
    ("values", "shares"), [([1, 3], [0.25, 0.75]), ([2, -2], [None, None])]
)
def test_share_of_total_is_null_when_the_total_is_zero(frame, values, shares):
    df = frame([(value,) for value in values], "value int")
    assert [
        share for (share,) in df.select(share_of_total(df, "value")).collect()
    ] == shares


def test_connected_components_handle_long_chains_stars_and_cycles(frame):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        *[(201, 202), (202, 200), (200, 201), (201, 200), (300, 300)],
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 200)),
        *[(201, 200), (202, 200)],
    ]
    assert_same_rows(
        find_component_roots(frame(edges, "a int, b int")).collect(), expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "slice_items"), [(4, 256), (4, 3), (5, 8), (1, 3)]
)
def test_frequent_itemsets_match_brute_force(
    frame, monkeypatch, min_baskets, slice_items
):
    monkeypatch.setattr(itemsets, "SLICE_ITEMS", slice_items)
    rng = random.Random(4)
    basket_sizes = [12, 11, 10, 9, 9, *(rng.randint(1, 5) for _ in range(40))]
    baskets = [sorted(rng.sample("abcdefghijkl", size)) for size in basket_sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]

    result_df = itemsets.frequent_itemsets(
        frame(rows, "basket int, item string"), min_baskets, 4
    )
    support_counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    expected = [
        (list(items), count, count / len(baskets))
        for items, count in support_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(result_df.collect(), expected)


def test_itemsets_avoid_quadratic_cost_for_one_large_basket(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    pairs_df = spark.range(100_000).selectExpr("id div 2 AS basket", "id AS item")
    result_df = itemsets.frequent_itemsets(
        large_basket_df.union(pairs_df), min_baskets=2, max_size=3
    )
    assert result_df.groupBy(F.size("items"), "basket_count").count().collect() == [
        (2, 2, 50_000)
    ]


def test_itemsets_avoid_quadratic_cost_for_many_large_baskets(spark):
    large_baskets_df = spark.range(300_000).selectExpr(
        "-1 - id % 12 AS basket", "id div 3 AS item"
    )
    pairs_df = spark.range(200_000).selectExpr(
        "id div 16 * 8 + id % 8 AS basket", "id div 2 AS item"
    )
    result_df = itemsets.frequent_itemsets(
        large_baskets_df.union(pairs_df), min_baskets=5, max_size=3
    )
    assert result_df.groupBy(F.size("items"), "basket_count").count().collect() == [
        (2, 5, 50_000)
    ]


def test_pairs_within_one_edit_match_brute_force(frame):
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé🐕", repeat=size)
    ]
    rows = [(row_id, "x", text) for row_id, text in enumerate([*texts, "aa", "aa"])]
    rows += [(100, "y", "aa"), (101, "y", "aaaa")]

    def is_within_one_edit(left: str, right: str) -> bool:
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs_df = pairs_within_one_edit(
        frame(rows, "id int, kind string, text string"), "text", ["kind"]
    )
    result_df = pairs_df.selectExpr(
        "least(one.id, other.id)", "greatest(one.id, other.id)", "distance"
    )
    expected = [
        (left[0], right[0], int(left[2] != right[2]))
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and is_within_one_edit(left[2], right[2])
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("partitions", ["3", "37"])
def test_dependency_scan_is_exact_across_partitions_with_skew(
    spark, frame, as_if_large, partitions
):
    rng = random.Random(5)
    owners = [
        rng.choice(["hot", "hot", None, str(rng.randrange(300))]) for _ in range(4000)
    ]
    notes = [
        None,
        "",
        "a",
        "a",
        "|",
        "%s",
        "%n",
        "%h",
        "%",
        "%%",
        "x" * 900,
        "x" * 900 + "|",
    ]
    rows = [
        (owner, rng.randrange(300), f"{owner}ton", rng.choice(notes))
        for owner in owners
    ]
    df = frame(rows, "owner string, till int, city string, note string")

    expected = []
    for (key_index, key), (column_index, column) in product(
        enumerate(df.columns[:2]), enumerate(df.columns)
    ):
        counts = defaultdict(Counter)
        for row in rows:
            counts[row[key_index]][row[column_index]] += 1
        violations = [
            values.total() - max(values.values()) for values in counts.values()
        ]
        if key != column:
            expected.append(
                (key, column, len(counts), sum(map(bool, violations)), sum(violations))
            )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            scan_functional_dependencies(df, ["owner", "till"]).collect(), expected
        )

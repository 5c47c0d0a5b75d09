"""Find connected components of similar nodes that share buckets, without enumerating all pairs.

Bucket members are first compared with the most central member (the leader), which connects a group
of near-duplicates at linear cost. Pairs within a component cannot change the result, so only nodes
outside a bucket's largest component still need to be compared with the rest. Bucket size is not
capped: the result is identical to verifying every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.union_find import union_find
from tillhouse.llm.workspace import Workspace

# These three sizes affect only cost and load balancing, not the result.
LARGE_BUCKET_THRESHOLD = 16
PROBE_SIZE = 32
MEMBERS_PER_SLICE = 256

SALT_EXPR = "pmod(xxhash64(node), slices) AS slice"
EXPLODE_SALTS_EXPR = "explode(sequence(0, slices - 1)) AS slice"

PairPredicate = Callable[[Column, Column], Column]


def find_bucket_components(
    workspace: Workspace,
    members: DataFrame,
    prefilter: PairPredicate,
    contents: DataFrame,
    is_match: PairPredicate,
    probe: bool = False,
) -> DataFrame:
    """Return every matched ``node`` with the ``root`` of its connected component.

    ``members`` has one row per ``bucket`` and ``node``, with ``distance`` (lower for members more
    likely to match the others), ``traits``, and ``needed``, the number of buckets a pair must
    share. ``prefilter`` cheaply prunes pairs by their traits. ``contents`` holds the ``content`` of
    each ``node``, which ``is_match`` compares exactly. Both DataFrames should be materialized.

    With ``probe``, nodes outside a large bucket's largest component are first compared with a
    sample of the bucket. This connects nodes on the periphery of a large cluster, and only the rest
    are compared with the whole bucket. It requires ``needed`` to be 1.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(contents.selectExpr("node", "content AS own"), "node").join(
            contents.selectExpr("node AS other", "content AS theirs"), "other"
        )
        return joined.filter(is_match(F.col("own"), F.col("theirs"))).select(
            "node", "other"
        )

    leader_pairs = workspace.save(
        _pair_with_leaders(workspace, members, prefilter), members.count()
    )
    roots = union_find(workspace, verify_pairs(leader_pairs))
    checked = leader_pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )

    def merge_components(
        roots: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        candidates = _pair_across_components(left, right, prefilter)
        edges = workspace.save(
            verify_pairs(candidates.join(checked, ["node", "other"], "left_anti"))
        )
        return roots if edges.isEmpty() else union_find(workspace, roots.union(edges))

    unresolved = _find_unresolved_buckets(workspace, members, roots)
    if probe:
        sample = unresolved.filter(
            f"pmod(xxhash64(bucket, node), members) < {PROBE_SIZE}"
        )
        roots = merge_components(
            roots,
            unresolved.selectExpr("*", SALT_EXPR),
            sample.selectExpr("*", EXPLODE_SALTS_EXPR),
        )
        large_buckets = unresolved.filter(f"members > {PROBE_SIZE}")
        unresolved = _find_unresolved_buckets(
            workspace, large_buckets.select("bucket", "node", "traits", "needed"), roots
        )
    return merge_components(
        roots,
        unresolved.selectExpr("*", EXPLODE_SALTS_EXPR),
        unresolved.selectExpr("*", SALT_EXPR),
    )


def _pair_with_leaders(
    workspace: Workspace, members: DataFrame, prefilter: PairPredicate
) -> DataFrame:
    """Pair each node with its most central bucket leader and the leaders of its large buckets."""
    leaders = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min(F.struct("distance", "node", "traits")).alias("leader"),
    )
    leaders = workspace.save(leaders.filter("members > 1"), members.count())
    candidates = members.join(leaders, "bucket").filter(
        (F.col("node") != F.col("leader.node"))
        & prefilter(F.col("traits"), F.col("leader.traits"))
    )
    leaders_by_node = candidates.groupBy("node").agg(
        F.expr("min(struct(leader.distance, leader.node)).node AS best"),
        F.expr(
            f"collect_set(leader.node) FILTER (WHERE members > {LARGE_BUCKET_THRESHOLD}) AS crowded"
        ),
    )
    return leaders_by_node.selectExpr(
        "node", "explode(array_union(array(best), crowded)) AS other"
    )


def _find_unresolved_buckets(
    workspace: Workspace, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, with the largest component's root as ``main``."""
    row_count = members.count()
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = workspace.save(with_roots.drop("distance"), row_count)
    bucket_stats = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max_by("root", "count").alias("main"),
            F.sum("count").alias("members"),
            F.ceil(F.sum("count") / MEMBERS_PER_SLICE).alias("slices"),
        )
    )
    bucket_stats = workspace.save(bucket_stats.filter("components > 1"), row_count)
    return workspace.save(with_roots.join(bucket_stats, "bucket"), row_count)


def _pair_across_components(
    left: DataFrame, right: DataFrame, prefilter: PairPredicate
) -> DataFrame:
    """Return cross-component candidate pairs. The salted join spreads each bucket across tasks."""
    outside_main = left.filter("root != main").selectExpr(
        "bucket", "slice", "struct(node, root, traits) AS a"
    )
    bucket_members = right.selectExpr(
        "bucket",
        "slice",
        "struct(node, root, traits, needed, root = main AS inside) AS b",
    )
    candidates = outside_main.join(bucket_members, ["bucket", "slice"]).filter(
        F.expr("a.root != b.root AND (b.inside OR a.node < b.node)")
        & prefilter(F.col("a.traits"), F.col("b.traits"))
    )
    # Normalize pair order, since the node outside the main component can differ between buckets.
    endpoints = "a.node", "b.node"
    pairs = candidates.groupBy(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return (
        pairs.agg(F.expr("count(*) >= min(b.needed) AS enough"))
        .filter("enough")
        .drop("enough")
    )

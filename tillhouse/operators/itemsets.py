"""Mine frequent itemsets with iterative self-joins, without collecting a basket into one row.

This is the level-wise Apriori search of Agrawal and Srikant (1994): an itemset is counted only in
baskets that contain two of its frequent subsets that differ in their last item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ratios import safe_divide
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.totals import global_aggregate
from tillhouse.scratch import materialize

# Baskets with more items than this ("wide" baskets) are split into slices for separate tasks.
SLICE_ITEMS = 256
_BITS_PER_MASK = 63


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item``, and should be stored or checkpointed.
    The result has each itemset's ``items`` in ascending order, its exact ``basket_count``, and its
    ``support`` as a fraction of all baskets.

    A frequent itemset occurs in at least one basket outside the ``min_baskets - 1`` largest. Those
    are therefore excluded from candidate generation, which avoids quadratic cost on very large
    baskets. They still count towards support: a per-item bitmask records membership in them.

    Likewise, an item in fewer than ``min_baskets`` wide baskets is not paired in any of them,
    because each of its frequent itemsets is generated from a narrow basket. The skipped baskets are
    recorded in ``unpaired``, and candidate itemsets are then checked against them.
    """
    if max_size < 2 or min_baskets < 1:
        raise ValueError("sets have at least two items and lie in at least one basket")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    baskets = materialize(
        basket_sizes.withColumn("basket_no", F.monotonically_increasing_id())
    )
    indexed_items = materialize(_index_baskets(basket_items, baskets, min_baskets))
    occurrences = _frequent_items(indexed_items, min_baskets)
    levels = []
    for size in range(2, max_size + 1):
        extended = _extend_itemsets(materialize(occurrences))
        support_counts = _count_support(
            extended, indexed_items.filter("slices > 1"), min_baskets
        )
        frequent = materialize(
            support_counts.filter(F.col("basket_count") >= min_baskets)
        )
        levels.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "basket_count")
        )
        occurrences = join_lookup(extended, frequent, ["prefix", "item"], "left_semi")
    support = safe_divide("basket_count", global_aggregate(baskets, F.count("*")))
    return reduce(DataFrame.union, levels).withColumn("support", support)


def _index_baskets(
    basket_items: DataFrame, baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Index rows of multi-item baskets by numeric ID, assigning bit flags to the largest ones."""
    wide_baskets = baskets.filter(F.col("size") > SLICE_ITEMS)
    largest = rank_top_n(
        wide_baskets, min(min_baskets - 1, _BITS_PER_MASK), "size", "basket_no", "place"
    )
    bit_flags = F.broadcast(
        largest.selectExpr("basket_no", "shiftleft(1L, place - 1) AS bit")
    )
    slices_expr = f"int(ceil(size / {SLICE_ITEMS})) AS slices"
    multi_item_rows = join_lookup(basket_items, baskets.filter("size > 1"), ["basket"])
    flagged = multi_item_rows.join(bit_flags, "basket_no", "left")
    return flagged.selectExpr("basket_no AS basket", slices_expr, "item", "bit")


def _frequent_items(marked: DataFrame, min_baskets: int) -> DataFrame:
    """Return the frequent item occurrences to pair, as 1-itemsets with an empty ``prefix``."""
    item_stats = marked.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.expr("bit_or(coalesce(bit, 0L)) AS in_largest"),
        F.expr(f"count_if(slices > 1) >= {min_baskets} AS often_wide"),
    )
    frequent = materialize(
        item_stats.filter(F.col("baskets") >= min_baskets).drop("baskets")
    )
    occurrences = join_lookup(marked.filter("bit IS NULL"), frequent, ["item"])
    is_paired = F.expr("slices = 1 OR often_wide")
    skipped_baskets = F.sort_array(F.collect_list("basket")).alias("skipped")
    unpaired = materialize(
        occurrences.filter(~is_paired).groupBy("item").agg(skipped_baskets)
    )
    return join_lookup(
        occurrences.filter(is_paired), unpaired, ["item"], "left", marked
    ).selectExpr(
        "basket",
        "slices",
        "slice(array(item), 1, 0) AS prefix",
        "item",
        "in_largest",
        "IF(often_wide, NULL, coalesce(skipped, array())) AS unpaired",
    )


def _count_support(
    occurrences: DataFrame, wide_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the exact ``basket_count`` of each candidate itemset that could be frequent."""
    partial_count = F.expr("count(*) + bit_count(min(in_largest)) AS found")
    candidates = occurrences.groupBy("prefix", "item", "unpaired").agg(partial_count)
    upper_bound = F.expr("found + zeroifnull(array_size(unpaired))")
    viable_candidates = materialize(candidates.filter(upper_bound >= min_baskets))
    required_items = viable_candidates.selectExpr(
        "prefix", "item", "explode(unpaired) AS basket"
    ).selectExpr("*", "explode(array_append(prefix, item)) AS member")
    matched_items = required_items.join(
        wide_basket_items.selectExpr("basket", "item AS member"), ["basket", "member"]
    )
    full_matches = (
        matched_items.groupBy("prefix", "item", "basket")
        .count()
        .filter("count > size(prefix)")
    )
    counts = viable_candidates.drop("unpaired").union(
        full_matches.selectExpr("prefix", "item", "1L")
    )
    return counts.groupBy("prefix", "item").agg(F.sum("found").alias("basket_count"))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Self-join k-itemsets on basket and prefix to generate candidate (k + 1)-itemsets."""
    salted = occurrences.selectExpr(
        "* EXCEPT (item, in_largest, unpaired)",
        "pmod(hash(item), slices) AS slice",
        "item AS last_item",
        "in_largest AS shorter_in_largest",
        "unpaired AS before",
    )
    replicated = occurrences.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS slice"
    )
    return (
        salted.join(replicated, ["basket", "slices", "slice", "prefix"])
        .filter("last_item < item")
        .selectExpr(
            "basket",
            "slices",
            "array_append(prefix, last_item) AS prefix",
            "item",
            "in_largest & shorter_in_largest AS in_largest",
            "coalesce(array_intersect(before, unpaired), before, unpaired) AS unpaired",
        )
    )

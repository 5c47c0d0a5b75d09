"""Fuzzy-match strings within an edit distance of 1, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_one_edit(
    df: DataFrame, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Pair distinct rows in each ``within`` group whose ``text_col`` differs by at most one edit.

    An edit inserts, deletes or substitutes one code point. Each pair appears once, as the structs
    ``one`` and ``other`` with their ``distance``. ``df`` should be stored or checkpointed.

    Every single-character deletion variant of each string is hashed. Two strings differ by a
    substitution if their variants match at the same position, and by a deletion if a variant of
    one matches the other in full. Barring hash collisions, the joins produce only true matches,
    so the cost grows with the total string length plus the size of the result.
    """
    group_prefix = "".join(f"{name}, " for name in within)
    hashed = df.selectExpr(
        f"xxhash64({group_prefix}{text_col}) AS text_hash", "struct(*) AS row"
    )
    variants = (
        df.select(*within, text_col)
        .distinct()
        .selectExpr("*", f"explode(sequence(1, length({text_col}) + 1)) AS position")
        .selectExpr(
            f"xxhash64({group_prefix}{text_col}) AS text_hash",
            "position",
            # The position past the end deletes nothing, which covers exact matches.
            f"xxhash64({group_prefix}overlay({text_col}, '', position, 1)) AS rest_hash",
        )
    )
    substitution_pairs = (
        variants.toDF("a", "position", "rest_hash")
        .join(variants.toDF("b", "position", "rest_hash"), ["position", "rest_hash"])
        .filter("a < b")
        .select("a", "b")
    )
    full_text_hashes = hashed.selectExpr("text_hash AS rest_hash")
    deletion_pairs = variants.join(
        full_text_hashes, "rest_hash", "left_semi"
    ).selectExpr("least(text_hash, rest_hash)", "greatest(text_hash, rest_hash)")
    same_group = "".join(f" AND one.{name} = other.{name}" for name in within)
    return (
        substitution_pairs.union(deletion_pairs)
        .distinct()
        .join(hashed.toDF("a", "one"), "a")
        .join(hashed.toDF("b", "other"), "b")
        .filter(f"(a != b OR one < other){same_group}")
        .select(
            "one",
            "other",
            F.levenshtein(f"one.{text_col}", f"other.{text_col}").alias("distance"),
        )
        .filter("distance <= 1")
    )

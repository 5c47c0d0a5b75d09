"""Remove exact and near-duplicate lines across the whole corpus.

Exact duplicates are collapsed first. Each distinct line then gets a MinHash signature over its
character shingles. Lines that share an LSH band bucket are verified with exact Jaccard similarity,
and union-find clusters the matches. Everything runs as DataFrame operations in the JVM. Distinct
lines are stored bucketed by shard, and only the LSH candidates are shuffled again.

The signature is a one-permutation MinHash: each shingle is hashed once and contributes to the
minimum of the single slot its hash selects. Short lines would leave slots empty, so their shingles
are rehashed with new seeds, and later rounds can only fill slots that are still empty (Dahlgaard,
Knudsen and Thorup, "Fast Similarity Sketching", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.buckets import LARGE_BUCKET_THRESHOLD, find_bucket_components
from tillhouse.llm.union_find import with_component_min
from tillhouse.llm.workspace import Workspace, fingerprint, with_lookup_columns
from tillhouse.session import session_settings, shuffle_partitions, get_unset_defaults

NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"
# A fixed-width encoding allows slicing a shingle by offset without scanning the line up to it.
FIXED_WIDTH, CHAR_BYTES = "UTF-32", 4
# Matches every byte of a UTF-8 character except the last.
UTF8_PREFIX_PATTERN = r"[\xC2-\xF4][\x80-\xBF]{0,2}(?=[\x80-\xBF])"
HASHES_PER_SLOT = 3
PARITY_WORDS = 16
HALVES = ("high", "low")
# Sized so that a shard's bands fit in the fast first-level map of Spark's hash aggregation.
LINES_PER_SHARD = 16_384
SHARD_EXPR = f"node div {LINES_PER_SHARD} AS shard"
HIGH_CARDINALITY_AGG_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
}
JOIN_SETTINGS = {
    # Most joins here have one small side, so let AQE use a shuffled hash join and skip the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Avoid reshuffling lines that are bucketed by shard when joining on shard and node.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match if the Jaccard similarity of their shingles is at least ``percent`` / 100.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** band_rows) ** bands.
    With the defaults, that is 0.995 at the threshold and 0.99998 at 0.9.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4

    def shingles(self, line: Column) -> Column:
        """Return the 64-bit hash of each shingle of ``shingle_chars`` code points.

        The line must be at least one shingle long.
        """
        width = CHAR_BYTES * self.shingle_chars

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.length(encoded) - (width - 1), F.lit(CHAR_BYTES)
            )
            return F.transform(
                starts, lambda pos: F.xxhash64(F.substring(encoded, pos, width))
            )

        return _evaluate_once(F.encode(line, FIXED_WIDTH), hash_shingles)

    def links(self, left: Column, right: Column) -> Column:
        """Check the exact Jaccard similarity of two structs of ``line`` and ``traits``."""
        union_size = F.size(
            F.array_union(self.shingles(left.line), self.shingles(right.line))
        )
        intersection_size = left.traits["size"] + right.traits["size"] - union_size
        is_similar = intersection_size * 100 >= union_size.cast("long") * self.percent
        return self.may_link(left.traits, right.traits) & is_similar

    def may_link(self, left: Column, right: Column) -> Column:
        """Prefilter a pair of lines, returning false only if they cannot be similar.

        Each argument is a ``traits`` struct from ``_compute_parity_bitmaps``, or null.
        """
        hamming_distance = sum(
            F.bit_count(left[f"word_{index}"].bitwiseXOR(right[f"word_{index}"]))
            for index in range(PARITY_WORDS)
        )
        bound = (left["size"] + right["size"]) * (100 - self.percent)
        return F.coalesce(hamming_distance * (100 + self.percent) <= bound, F.lit(True))


def drop_similar_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first of each cluster of similar lines.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. Blank
    lines are always kept, and lines shorter than a shingle only match exact duplicates. Null text
    stays null. Rows with the same ID and text are treated as one document and get the same result.
    Adds ``n_lines`` (non-blank lines before deduplication) and ``n_dropped_lines``, replacing any
    existing columns with those names. All rows and all other columns are preserved.
    """
    spark = documents.sparkSession
    doc_key = fingerprint("doc_id", "text")
    with session_settings(spark, get_unset_defaults(spark, JOIN_SETTINGS)), Workspace(
        spark
    ) as workspace:
        distinct_lines = _get_distinct_lines(documents, doc_key).selectExpr(
            "*", SHARD_EXPR
        )
        lines = workspace.save_bucketed(
            distinct_lines, "shard", 3 * shuffle_partitions(spark)
        )
        roots = _cluster_similar_lines(workspace, lines.drop("place"), similarity)
        retained = workspace.keep(
            _get_retained_line_numbers(workspace, lines.drop("line"), roots)
        )
    # Compute all outputs as one struct, staged in n_lines until it is unpacked below.
    cleaned = with_lookup_columns(
        documents, doc_key, retained, lambda row: {"n_lines": _rebuild_document(row)}
    )
    output_columns = "text", "n_lines", "n_dropped_lines"
    return cleaned.withColumns(
        {name: F.col("n_lines")[name] for name in output_columns}
    )


def _get_distinct_lines(documents: DataFrame, doc_key: Column) -> DataFrame:
    """Return each distinct ``line`` with its first occurrence (``place``) and a ``node`` ID."""
    lines = documents.select("doc_id", "text", doc_key.alias("document")).select(
        "doc_id",
        "document",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    position = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "document", "number"
    )
    # This is a sort-based aggregation, so a leading hash key avoids most string comparisons.
    grouped = lines.filter(~_is_blank(F.col("line"))).groupBy(
        F.xxhash64("line"), "line"
    )
    first_occurrences = grouped.agg(F.min(position).alias("place"))
    return first_occurrences.select(
        "line", "place", F.monotonically_increasing_id().alias("node")
    )


def _cluster_similar_lines(
    workspace: Workspace, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    with session_settings(
        workspace.spark,
        get_unset_defaults(workspace.spark, HIGH_CARDINALITY_AGG_SETTINGS),
    ):
        band_buckets = workspace.save(_find_shared_buckets(lines, similarity))
    distinct_buckets = workspace.save(
        _deduplicate_buckets(band_buckets), band_buckets.count()
    )
    # The line with the largest total bucket size is closest to the center of its cluster.
    node_window = Window.partitionBy("node")
    memberships = workspace.save(
        band_buckets.join(distinct_buckets, "bucket").select(
            "bucket",
            "node",
            (-F.sum("count").over(node_window)).alias("distance"),
            (F.max("count").over(node_window) > LARGE_BUCKET_THRESHOLD).alias(
                "crowded"
            ),
        )
    )
    candidates = workspace.save(
        _join_by_shard(lines, memberships.select("node"), "left_semi")
    )
    with_bitmaps = workspace.save(
        candidates.join(_compute_parity_bitmaps(candidates, similarity), "node")
    )
    contents = with_bitmaps.selectExpr("node", "struct(line, traits) AS content")
    large_bucket_nodes = with_bitmaps.drop("line").join(
        memberships.filter("crowded"), "node", "left_semi"
    )
    members = memberships.join(large_bucket_nodes, "node", "left")
    members = workspace.save(
        members.selectExpr("bucket", "node", "distance", "traits", "1 AS needed")
    )
    return find_bucket_components(
        workspace, members, similarity.may_link, contents, similarity.links, probe=True
    )


def _find_shared_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (``bucket``, ``node``) rows for buckets with multiple lines, using one shuffle.

    Lines are randomly distributed over shards, so a hot bucket appears more than once in shard 0.
    These buckets need no counting, and their keys are salted to avoid skew. There are fewer of them
    than there are bands in one shard.
    """
    first_shard = compute_band_buckets(lines.filter("shard = 0"), similarity)
    hot_buckets = (
        first_shard.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket AS known")
    )
    band_buckets = compute_band_buckets(lines, similarity)
    salted = band_buckets.join(
        F.broadcast(hot_buckets), F.expr("bucket = known"), "left"
    ).selectExpr(
        "node", "known", "IF(known IS NULL, bucket, xxhash64(bucket, node)) AS key"
    )
    with_counts = salted.withColumn(
        "members", F.count("*").over(Window.partitionBy("key"))
    )
    shared_buckets = with_counts.filter("known IS NOT NULL OR members > 1")
    return shared_buckets.selectExpr("coalesce(known, key) AS bucket", "node")


def _deduplicate_buckets(band_buckets: DataFrame) -> DataFrame:
    """Return one ``bucket`` and its member ``count`` for each distinct set of members.

    Near-duplicates collide in most bands, and repeated collisions add no new candidate pairs.
    """
    node_hash = fingerprint("node")
    bucket_hashes = band_buckets.groupBy("bucket").agg(
        F.count("*").alias("count"),
        *(F.bit_xor(node_hash[half]).alias(half) for half in HALVES),
    )
    return (
        bucket_hashes.groupBy(*HALVES, "count")
        .agg(F.min("bucket").alias("bucket"))
        .drop(*HALVES)
    )


def _join_by_shard(lines: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Join on ``node``, shuffling only ``nodes``, which has at most a few rows per line.

    Do not coalesce the result: a task holds the hash tables of all its partitions in memory.
    """
    sharded_nodes = nodes.selectExpr("*", SHARD_EXPR).hint("shuffle_hash")
    return (
        lines.join(sharded_nodes, ["shard", "node"], how)
        .drop("shard")
        .hint("rebalance")
    )


def compute_band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one LSH ``bucket`` per ``node`` and band of the MinHash signature of its ``line``."""
    width = similarity.shingle_chars
    num_bands = similarity.bands
    num_slots = num_bands * similarity.band_rows
    # With shard among the grouping keys, the partial and final aggregations run in one task.
    group_keys = lines.drop("node", "line").columns
    encoded = (
        lines.filter(F.substring("line", width, 1) != "")
        .select(
            *group_keys, "node", _extract_last_utf8_bytes(F.col("line")).alias("chars")
        )
        # These are never null; making them non-nullable removes per-shingle null checks in codegen.
        .selectExpr(
            *group_keys, "coalesce(node, 0) AS node", "coalesce(chars, X'') AS chars"
        )
        .withColumn("n", F.expr(f"greatest(length(chars) - {width - 1}, 1)"))
    )
    hash_rounds = F.sequence(
        F.lit(0), F.expr(f"{HASHES_PER_SLOT * num_slots - 1} div n")
    )
    slot_expr = (
        f"shiftright((shiftright(hash, 12) & 4095) * {similarity.band_rows}, 12)"
    )
    shingle_hashes = (
        encoded.withColumn("deal", F.explode(hash_rounds))
        .withColumn("at", F.explode(F.expr("sequence(1, n, 1)")))
        .withColumn(
            "hash", F.xxhash64("deal", F.substring("chars", F.col("at"), width))
        )
        .selectExpr(
            *group_keys,
            f"node * {num_bands} + shiftright((hash & 4095) * {num_bands}, 12) AS cell",
            f"shiftleft({slot_expr}, 52) | shiftleft(deal, 40) | shiftrightunsigned(hash, 24) AS value",
        )
    )
    # The slot is in a value's high bits, so XOR with a slot index sorts that slot's values first.
    min_hashes = [
        F.expr(f"min(value ^ {row << 52}L)") for row in range(similarity.band_rows)
    ]
    bucket = F.xxhash64(F.col("cell") % num_bands, *min_hashes).alias("bucket")
    band_hashes = shingle_hashes.groupBy(*group_keys, "cell").agg(bucket)
    buckets = band_hashes.selectExpr(f"cell div {num_bands} AS node", "bucket")
    return buckets.coalesce(shuffle_partitions(lines.sparkSession))


def _extract_last_utf8_bytes(line: Column) -> Column:
    """Return the last UTF-8 byte of each character, for cheap slicing and hashing.

    Equal shingles stay equal. Rare collisions are resolved by the exact similarity check.
    """
    last_bytes = F.regexp_replace(
        F.decode(line.cast("binary"), "ISO-8859-1"), UTF8_PREFIX_PATTERN, ""
    )
    # Fast path: Latin-1 letters share one lead byte, so skip the regex if no other one occurs.
    latin_bytes = F.replace(line, F.lit(b"\xc3").cast("string")).cast("binary")
    is_latin = F.length(latin_bytes) == F.length(line)
    return F.when(is_latin, latin_bytes).otherwise(F.encode(last_bytes, "ISO-8859-1"))


def _compute_parity_bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's distinct shingle count and parity bitmap as a ``traits`` struct.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    number of shingles in which the lines differ.
    """
    shingle_sets = lines.select(
        "node", F.array_distinct(similarity.shingles(F.col("line"))).alias("set")
    )
    # With a plain explode, Spark would compute each set a second time to filter out empty ones.
    bits = shingle_sets.select(
        "node", F.explode_outer("set").alias("shingle")
    ).selectExpr(
        "node",
        f"shiftrightunsigned(shingle, 6) % {PARITY_WORDS} AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    words = [
        F.expr(f"bit_xor(IF(word = {index}, bit, 0)) AS word_{index}")
        for index in range(PARITY_WORDS)
    ]
    return bits.groupBy("node").agg(
        F.struct(F.count("*").alias("size"), *words).alias("traits")
    )


def _get_retained_line_numbers(
    workspace: Workspace, lines: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return, per document ``key``, the ``numbers`` of lines that come first in their cluster."""
    clustered = workspace.save(_join_by_shard(lines, roots, "inner"))
    duplicates = with_component_min(workspace, roots, clustered, "place").filter(
        "place != smallest"
    )
    flagged = lines.selectExpr(
        "place.document.*", "place.number", "false AS later"
    ).union(duplicates.selectExpr("place.document.*", "place.number", "true"))
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    retained_expr = (
        "array_except(collect_list(number), collect_list(IF(later, number, NULL)))"
    )
    per_document = (
        flagged.repartition(*HALVES)
        .groupBy(*HALVES)
        .agg(F.expr(retained_expr).alias("numbers"))
    )
    return per_document.select(F.struct(*HALVES).alias("key"), "numbers")


def _rebuild_document(lookup_row: Column) -> Column:
    """Return a struct of the new ``text`` and line counts, given the line ``numbers`` to retain."""
    retained_indices = F.coalesce(lookup_row["numbers"], F.array().cast("array<int>"))

    def rebuild_from_lines(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            output_lines = F.transform(
                F.sort_array(F.concat(retained_indices, blank_indices)),
                lambda i: lines[i],
            )
            n_lines = F.zeroifnull(
                F.array_size(lines) - F.array_size(blank_indices)
            ).cast("long")
            return F.struct(
                F.array_join(output_lines, "\n").alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - F.size(retained_indices)).alias("n_dropped_lines"),
            )

        blank_indices = F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        return _evaluate_once(F.array_compact(blank_indices), build_result)

    return _evaluate_once(F.split("text", "\n"), rebuild_from_lines)


def _is_blank(line: Column) -> Column:
    # Checking the first character short-circuits the regex for most lines.
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(NON_BLANK_PATTERN)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once, even in a lambda or a join condition."""
    return F.transform(F.array(value), func)[0]

"""An exact Jaccard self-join of documents on their word shingle sets.

Candidate generation uses prefix filtering: with shingles ordered by ascending frequency, two
similar sets share at least two prefix shingles. Overlaps are found with the size-aware algorithm
from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Small sets
enumerate all pairs of prefix shingles and are joined on those pairs, while large sets scan the
posting lists of their shingles and count co-occurrences. The size threshold minimizes the estimated
cost. Every candidate pair is then verified against the full sets.

Shingles are represented as 64-bit hashes and texts as 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import as_bytes, map_texts, lengths_to_offsets, split_words
from tillhouse.llm.buckets import find_bucket_components
from tillhouse.llm.union_find import with_component_min
from tillhouse.llm.workspace import Workspace, fingerprint, with_lookup_columns

# Approximate cost of storing and shuffling a row, relative to scanning one posting list entry.
ROW_COST = 200
# The prefilter samples this multiple of the fraction of a set that may differ from a similar set.
SCREENING_MARGIN = 1.5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard threshold: two sets match if ``100 * |intersection| >= percent * |union|``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")

    def links(self, left: Column, right: Column) -> Column:
        """Apply the exact Jaccard test to two arrays of distinct shingles."""
        return self._suffices(
            F.size(F.array_intersect(left, right)), F.size(left) + F.size(right)
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Check if two sets can match, assuming they joined on their first or second common shingle."""
        max_overlap = F.least(
            left["rest"] + 1, right["rest"] + 1, left["size"], right["size"]
        )
        return (left["probes"] | right["probes"]) & self._suffices(
            max_overlap, left["size"] + right["size"]
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= total_size.cast("long") * self.percent
        )


def group_similar_documents(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    boundary: int | None = None,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` (the connected component's lowest ``doc_id``).

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text shorter than the
    shingle width yields a single shingle of all its words. A text that is null or has no words
    never matches. Each row is a separate document, so duplicate rows match each other. A row with
    a null ID can belong to a component but never supplies its ID. The two columns overwrite any
    with the same names; all other columns pass through. ``boundary`` is the minimum size of a large
    set and only affects performance.
    """
    key = fingerprint("text")
    texts = documents.select("doc_id", "text", key.alias("key"))
    with Workspace(documents.sparkSession) as workspace:
        sets = workspace.save(
            _build_distinct_sets(
                texts,
                workspace.save(_find_isolated_texts(texts, similarity)),
                similarity,
            )
        )
        candidate_sets = sets.filter("NOT lone").selectExpr(
            "node", "size", "shingles AS content"
        )
        prefixes = workspace.save(
            _select_prefix_shingles(workspace, candidate_sets, similarity)
        )
        boundary = (
            choose_size_threshold(prefixes) if boundary is None else max(boundary, 2)
        )
        members = workspace.save(
            _build_shingle_pair_buckets(prefixes, boundary).union(
                _build_inverted_index(prefixes, boundary)
            )
        )
        roots = find_bucket_components(
            workspace, members, similarity.may_link, candidate_sets, similarity.links
        )
        components = with_component_min(
            workspace, roots, sets.drop("shingles"), "first_id"
        )
        component_lookup = workspace.keep(components.select("key", "size", "smallest"))

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        component_id = F.when(lookup_row["size"] > 0, lookup_row["smallest"]).otherwise(
            F.col("doc_id")
        )
        return {"n_shingles": lookup_row["size"], "component_id": component_id}

    return with_lookup_columns(documents, key, component_lookup, build_columns)


def choose_size_threshold(prefixes: DataFrame) -> int:
    """Return the minimum size of a large set, as the power of two with the lowest estimated cost.

    A set with n prefix shingles produces n(n-1)/2 rows if treated as small. If treated as large, it
    produces n rows and scans their posting lists. Only one row per power of two is collected to the
    driver.
    """
    set_costs = prefixes.groupBy("node", "size").agg(
        F.expr(f"{ROW_COST} * count(*) * (count(*) - 1) / 2 AS as_small"),
        F.expr(f"{ROW_COST} * count(*) + sum(double(frequency - 1)) AS as_large"),
    )
    size_buckets = set_costs.filter("size > 1").groupBy(F.length(F.bin("size")))
    cost_deltas = [
        (1, 0.0),
        *sorted(size_buckets.agg(F.expr("sum(as_small - as_large)")).collect()),
    ]
    bit_lengths, costs = zip(*cost_deltas)
    return 2 ** min(zip(accumulate(costs), bit_lengths))[1]


def _find_isolated_texts(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Find texts with too many unique shingles to match any other, typically most of a corpus.

    Counting within a fraction of the hash range is enough to prove this and avoids indexing the
    remainder. Texts that this prefilter can't rule out simply proceed to the join.
    """
    sample_fraction = SCREENING_MARGIN * (100 - similarity.percent) / 100
    sets = texts.select(
        "key",
        _shingle_set_column(F.col("text"), similarity, sample_fraction).alias("set"),
    )
    shingle_stats = (
        sets.selectExpr("key.*", "set.size", "explode(set.shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("high"), F.max("high"), F.max("low"), F.max("size"))
        .toDF("shingle", "least_high", "high", "low", "size")
    )
    unique_counts = (
        shingle_stats.filter("least_high = high").groupBy("high", "low", "size").count()
    )
    isolated = unique_counts.filter(
        f"100 * (size - count) < {similarity.percent} * size"
    )
    return isolated.selectExpr("struct(high, low) AS key", "size AS lone_size")


def _build_distinct_sets(
    texts: DataFrame, isolated: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return one ``node`` per distinct text with its ``size`` and, unless isolated, ``shingles``."""
    distinct_texts = texts.groupBy("key").agg(F.min("doc_id"), F.first("text"))
    joined = distinct_texts.toDF("key", "first_id", "text").join(
        isolated, "key", "left"
    )
    candidate_text = F.when(F.isnull("lone_size"), F.col("text"))
    return joined.withColumn(
        "set", _shingle_set_column(candidate_text, similarity)
    ).selectExpr(
        "key",
        "first_id",
        "monotonically_increasing_id() AS node",
        "lone_size IS NOT NULL AS lone",
        "coalesce(lone_size, set.size) AS size",
        "set.shingles",
    )


def _select_prefix_shingles(
    workspace: Workspace, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Select shared shingles that could be the first or second common shingle of a matching pair.

    ``rest`` is the suffix length: the shingle itself plus all later shingles in its set.
    """
    postings = sets.selectExpr("node", "size", "explode(content) AS shingle")
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = postings.join(
        workspace.save(frequencies.filter("frequency > 1")), "shingle"
    )
    descending_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    ranked = shared.withColumn(
        "rest", F.row_number().over(descending_window).cast("long")
    )
    return ranked.filter(f"100 * (rest + 1) >= {similarity.percent} * size")


def _build_shingle_pair_buckets(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Bucket small sets by each pair of prefix shingles, and singleton sets by their shingle."""
    small_prefixes = prefixes.filter(F.col("size") < boundary)
    earlier = small_prefixes.selectExpr(
        "node", "shingle AS earlier", "rest AS earlier_rest"
    )
    pairs = small_prefixes.join(earlier, "node").filter(
        "earlier_rest > rest OR size = 1"
    )
    return _to_bucket_members(
        pairs, F.xxhash64("earlier", "shingle"), probes=F.lit(True), needed=1
    )


def _build_inverted_index(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Bucket sets by prefix shingle. Small sets are indexed only for large sets to probe."""
    postings = prefixes.filter(2 * F.col("size") > boundary)
    return _to_bucket_members(
        postings, F.col("shingle"), probes=F.col("size") >= boundary, needed=2
    )


def _to_bucket_members(
    df: DataFrame, bucket: Column, probes: Column, needed: int
) -> DataFrame:
    return df.select(
        bucket.alias("bucket"),
        "node",
        F.expr("1 - rest / size AS distance"),
        F.struct("size", "rest", probes.alias("probes")).alias("traits"),
        F.lit(needed).alias("needed"),
    )


def _shingle_set_column(
    text: Column, similarity: ShingleSimilarity, share: float = 1.0
) -> Column:
    """Return the full set ``size`` and the ``shingles`` in the lowest ``share`` of the hash range."""
    compute_sets = partial(
        _compute_shingle_sets, width=similarity.shingle_words, share=share
    )
    return map_texts(text, compute_sets, "size long, shingles array<long>")


def _compute_shingle_sets(texts: pa.Array, width: int, share: float) -> pa.Array:
    hashes, text_indices = _hash_shingles(texts, width)
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_indices))):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    is_sampled = is_distinct & (hashes >> np.uint64(32) < share * 2**32)
    offsets = lengths_to_offsets(
        np.bincount(text_indices[is_sampled], minlength=len(texts))
    )
    sizes = np.bincount(text_indices[is_distinct], minlength=len(texts))
    shingles = pa.ListArray.from_arrays(offsets, hashes[is_sampled].view(np.int64))
    return pa.StructArray.from_arrays([sizes, shingles], ["size", "shingles"])


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    # Zero-pad each text so that short texts still produce a full-width shingle.
    positions = np.arange(len(words)) + text_indices * width
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = vocab_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ padded[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    last_start = lengths_to_offsets(word_counts)[:-1] + np.maximum(
        word_counts - width, 0
    )
    is_shingle_start = np.arange(len(words)) <= last_start[text_indices]
    return hashes[positions[is_shingle_start]], text_indices[is_shingle_start]

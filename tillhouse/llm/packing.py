"""Pack tokenized documents into as few training sequences as possible.

Pieces are hash-partitioned into pools of bounded size. Each pool has the same length distribution
as the whole corpus, so packing pools independently loses almost no efficiency. This is the only
shuffle. Only the lengths are sent to Python; the token IDs stay in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import configure_workers
from tillhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from tillhouse.llm.token_pieces import tokenize_into_pieces

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 65_536


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces``, add ``ids_crc32`` and ``pack`` the pieces.

    Null or empty texts, duplicate rows and rows with null IDs are packed like any other document.
    Empty input returns no rows.
    """
    # Each token is at least one byte, which bounds the number of pieces without tokenizing.
    num_rows, text_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_pools = max(
        math.ceil((num_rows + (text_bytes or 0) / capacity) / pool_pieces), 1
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity, eos_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity, num_pools)


def pack(pieces: DataFrame, capacity: int, num_pools: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Each piece needs ``doc_id``, ``piece``, ``ids_crc32`` and a ``length`` from 1 to ``capacity``.
    Pools are sorted by these columns so that task retries produce the same assignments.
    """

    def pack_pools(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rows = chain.from_iterable(
            zip(*(col.to_pylist() for col in batch)) for batch in batches
        )
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            yield _pack_pool(pool_id, [length for _, length in pool_rows], capacity)

    configure_workers(pieces.sparkSession)
    # Salt with the input partition ID to avoid skew from a heavily repeated doc_id. The
    # sequence_id column holds the pool ID until sequences are assigned.
    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length", F.spark_partition_id()),
        F.lit(num_pools),
    )
    partitioned = (
        pieces.withColumn("sequence_id", pool_id.cast("int"))
        .repartitionById(num_pools, "sequence_id")
        .sortWithinPartitions("sequence_id", "doc_id", "piece", "length", "ids_crc32")
    )
    pack_udf = F.arrow_udf(
        pack_pools, "sequence_id long, offset long"
    ).asNondeterministic()
    packed = partitioned.withColumn("offset", pack_udf("sequence_id", "length"))
    return packed.withColumns(
        {name: F.col("offset")[name] for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_pool(pool_id: int, lengths: list[int], capacity: int) -> pa.Array:
    if not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
    slots = sorted(
        (length, (pool_id << 32) + bin_index, end - length)
        for bin_index, bin_lengths in enumerate(bins)
        for length, end in zip(bin_lengths, accumulate(bin_lengths))
    )
    # Equal-length pieces are interchangeable, so match pieces to slots in order of length.
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = slots
    return pa.StructArray.from_arrays(
        [assignments[:, 1], assignments[:, 2]], ["sequence_id", "offset"]
    )

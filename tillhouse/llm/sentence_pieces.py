"""SentencePiece encoding that tokenizes each distinct word in the corpus only once.

If no piece contains a whitespace marker after another character, pieces never cross word
boundaries, and a text's token IDs are the concatenation of its words' IDs. The steps are:

1. Store the documents in blocks of a few megabytes, bucketed by block.
2. Shuffle each block's distinct words to the shards of the word table, so even a frequent word
   like "the" is shuffled only once per block.
3. In each shard, tokenize a word on its first lookup, then cache and return its token IDs.
4. Cogroup the responses with their blocks and expand the IDs to every occurrence of each word.

The texts themselves are never shuffled, and only the model is broadcast.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    TextChunks,
    as_bytes,
    map_lists,
    lengths_to_offsets,
    configure_workers,
)
from tillhouse.scratch import scratch_path
from tillhouse.session import shuffle_partitions

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BLOCK_BYTES = 16 << 20
BYTES_PER_ROW = 32
# Safe delimiters: 0xFF never occurs in UTF-8, and -1 is never a token ID.
WORD_SEPARATOR = b"\xff"
END_OF_WORD = -1


class SentencePieceCodec:
    """Encodes and decodes exactly as the sentencepiece library does with the given model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = spark.sparkContext.broadcast(Path(model_path).read_bytes())
        processor = self._processor()
        pieces = processor.id_to_piece(list(range(len(processor))))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that span words")
        if processor.normalize("a") != f"{SPACE_MARKER}a":
            raise ValueError(f"{model_path} doesn't mark the start of a text")

    def encode(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of ``text``, wrapped in BOS and EOS tokens.

        Each input row produces one output row, including duplicates and rows with a null ID. Null
        text is treated as empty and encodes to just BOS and EOS. A text is never split across
        blocks. Other columns are dropped.
        """
        configure_workers(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("long"), F.ifnull("text", F.lit(""))
        )
        blocks = _materialize_blocks(texts.toDF("doc_id", "text"), block_bytes)
        num_shards = max(blocks.select("block").distinct().count(), 1)

        def build_requests(block: pa.Table) -> pa.Table:
            return self._requests(block, num_shards)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._answers(batches)

        def assemble_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
            return self._ids_by_position(block, responses, num_shards)

        requests = blocks.groupBy("block").applyInArrow(
            build_requests, "block long, shard long, words binary"
        )
        responses = requests.groupBy("shard").applyInArrow(
            encode_shard, "block long, shard long, ids binary"
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(assemble_ids, "doc_id long, ids array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text. A null or empty array gives an empty string."""
        processor = self._processor()
        return map_lists(ids, lambda values: processor.decode(values.tolist()) or "")

    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    def _words(self, block: pa.Table, num_shards: int) -> tuple[TextChunks, pa.Table]:
        """Return the block split into words, and a table of distinct words sorted by ``shard``.

        Each distinct word carries its original ``index``. Whitespace markers are stored as spaces,
        which take one byte instead of three.
        """
        normalize = self._processor().normalize
        normalized = (
            normalize(text.as_py()).replace(SPACE_MARKER, " ") for text in block["text"]
        )
        chunks = TextChunks(
            pa.array(normalized, pa.string(), size=len(block)), _word_start_mask
        )
        hashes = np.fromiter(map(zlib.crc32, as_bytes(chunks.distinct)), np.int64)
        words = {
            "shard": hashes % num_shards,
            "word": chunks.distinct,
            "index": np.arange(len(hashes)),
        }
        return chunks, pa.table(words).sort_by(
            [("shard", "ascending"), ("word", "ascending")]
        )

    def _requests(self, block: pa.Table, num_shards: int) -> pa.Table:
        _, distinct_words = self._words(block, num_shards)
        shard_ids, counts = np.unique(
            distinct_words["shard"].to_numpy(), return_counts=True
        )
        payloads = [
            zstandard.compress(
                WORD_SEPARATOR.join(as_bytes(distinct_words["word"][start:end]))
            )
            for start, end in pairwise(lengths_to_offsets(counts))
        ]
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "block": block_ids,
                "shard": shard_ids,
                "words": pa.array(payloads, pa.binary()),
            }
        )

    def _answers(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize the words requested from one shard, caching only its distinct words in memory."""
        processor = self._processor()
        cache = {
            b" ": array(
                "i", [processor.piece_to_id(SPACE_MARKER), END_OF_WORD]
            ).tobytes()
        }

        def encode_request(request: bytes) -> bytes:
            words = zstandard.decompress(request).split(WORD_SEPARATOR)
            cache_misses = [word for word in words if word not in cache]
            # Strip the leading marker, since sentencepiece adds it back.
            stripped = [
                word[1:].decode().replace(" ", SPACE_MARKER) for word in cache_misses
            ]
            for word, ids in zip(
                cache_misses, processor.encode(stripped, num_threads=1)
            ):
                cache[word] = array("i", [*ids, END_OF_WORD]).tobytes()
            return zstandard.compress(b"".join(cache[word] for word in words))

        for batch in requests:
            ids = pa.array(map(encode_request, batch["words"].to_pylist()), pa.binary())
            yield batch.select(["block", "shard"]).append_column("ids", ids)

    def _ids_by_position(
        self, block: pa.Table, responses: pa.Table, num_shards: int
    ) -> pa.Table:
        chunks, distinct_words = self._words(block, num_shards)
        payloads = responses.sort_by("shard")["ids"].to_pylist()
        flat_ids = np.frombuffer(
            b"".join(map(zstandard.decompress, payloads)), np.int32
        )
        lengths = np.diff(np.flatnonzero(flat_ids == END_OF_WORD), prepend=-1) - 1
        word_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), flat_ids[flat_ids != END_OF_WORD]
        )
        ids = chunks.join(word_ids.take(pc.sort_indices(distinct_words["index"])))

        processor = self._processor()
        offsets = ids.offsets.to_numpy()
        special_ids = np.tile([processor.bos_id(), processor.eos_id()], len(ids))
        wrapped_ids = np.insert(
            ids.values.to_numpy(), np.repeat(offsets, 2)[1:-1], special_ids
        )
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(offsets) + 2), wrapped_ids
        )
        return pa.table({"doc_id": block["doc_id"], "ids": ids})


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Flag the first marker of each run as a word start, since a piece may span several markers."""
    is_marker = content == ord(" ")
    return is_marker & ~np.roll(is_marker, 1)


def _materialize_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign consecutive rows to blocks and write them bucketed, so grouping needs no shuffle.

    The files remain in shared scratch storage because the result rereads them on every action.
    """

    def assign_block_ids(size_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        byte_offset = 0
        for batch in size_batches:
            lengths = batch.to_numpy().astype(np.int64) + BYTES_PER_ROW
            yield pa.array((byte_offset + np.cumsum(lengths)) // block_bytes)
            byte_offset += lengths.sum()

    spark = texts.sparkSession
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    local_block_id = F.arrow_udf(assign_block_ids, "long").asNondeterministic()(
        F.octet_length("text")
    )
    block_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + local_block_id
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = (
        texts.withColumn("block", block_id)
        .write.format("parquet")
        .option("compression", "zstd")
    )
    bucketed_writer = writer.bucketBy(
        min(shuffle_partitions(spark), max_buckets), "block"
    )
    bucketed_writer.saveAsTable(table_name, path=scratch_path(spark, "blocks"))
    blocks = spark.table(table_name)
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec, so drop the table.
    spark.sql(f"DROP TABLE {table_name}")
    return blocks

"""Tokenize documents with a byte-level BPE and split long ones to fit the sequence length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.batches import TextChunks, lengths_to_offsets, configure_workers

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 2_000
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Only documents over the limit are split, and only the first piece may be short. Each output row
    has the ``doc_id``, a zero-based ``piece`` index, its ``start`` offset and ``length`` in tokens,
    and the token ``ids`` as little-endian uint32. Null text is treated as empty and yields only the
    EOS token. Every input row is a document, including duplicates and rows with a null id. Other
    columns are dropped.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    definition = spark.sparkContext.broadcast(
        _load_byte_level_definition(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value)
        for batch in batches:
            ids = encoder.encode(batch["text"].fill_null(""))
            yield _pieces(batch["doc_id"], ids, max_length, eos_id)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


class CachingWordEncoder:
    """Encoder that caches token ids per word and matches the underlying tokenizer's output.

    The cache holds the first ``WORD_CACHE_SIZE`` distinct words, which cover the frequent ones.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = TextChunks(texts, _word_start_mask)
        # Build the hash table on the batch's words (the smaller side) and probe it with the cache.
        batch_indices = (
            pc.index_in(self._words, chunks.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = chunks.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenized, batches)])
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return chunks.join(ids.take(cache_indices))

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(encoding.word_ids, minlength=len(words))
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingWordEncoder:
    return CachingWordEncoder(definition)


def _load_byte_level_definition(path: str) -> str:
    """Read the tokenizer JSON and check that no token can span a ``_word_start_mask`` boundary."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    space_tokens = [
        token
        for token in config["added_tokens"]
        if token["rstrip"] or " " in token["content"]
    ]
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or space_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Mark each space that follows non-whitespace. No byte-level token spans such a boundary."""
    mask = (content == ord(" ")) & (np.roll(content, 1) > ord(" "))
    after_multibyte = np.flatnonzero(mask[2:] & (content[1:-1] >= 0x80)) + 2
    suffixes = (
        content[after_multibyte - 2].astype(np.int32) << 8
        | content[after_multibyte - 1]
    )
    mask[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    return mask


def _pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
        ID_TYPE, copy=False
    )
    full_pieces, remainder = np.divmod(np.diff(offsets).astype(np.int64), max_length)
    doc_index = np.repeat(np.arange(len(ids)), full_pieces + 1)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(full_pieces + 1)[doc_index]
    )
    end = remainder[doc_index] + 1 + piece_index * max_length
    start = np.maximum(end - max_length, 0)
    byte_offsets = lengths_to_offsets((end - start) * ID_TYPE.itemsize)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
    }
    return pa.record_batch(columns)

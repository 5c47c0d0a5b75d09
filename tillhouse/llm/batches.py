"""Run NumPy and Arrow code on text columns in batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import get_unset_defaults

SLICE_BYTES = 1 << 20
# A worker needs several times its batch size in memory; Spark's 64 MB default assumes narrow rows.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size, if unset, and add this library to the workers' ``PYTHONPATH``.

    The path supports sessions run from a source checkout. On a cluster, use ``--py-files``.
    """
    for name, value in get_unset_defaults(spark, WORKER_SETTINGS).items():
        spark.conf.set(name, value)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to batches of whole texts, returning one value per text.

    Nulls are treated as empty strings.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_slices(texts, slice_bytes)]
        )

    configure_workers(SparkSession.active())
    return F.arrow_udf(process_batch, result_type)(text)


def map_lists(values: Column | str, func: Callable[[np.ndarray], str]) -> Column:
    """Map each numeric array to a string with ``func``. Nulls are treated as empty arrays."""

    def process_batch(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        return pa.array(
            [func(flat[start:end]) for start, end in pairwise(offsets)], pa.string()
        )

    configure_workers(SparkSession.active())
    return F.arrow_udf(process_batch, "string")(values)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all non-empty words with their source text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().to_numpy()[non_empty],
    )


class TextChunks:
    """Texts split into dictionary-encoded chunks, so only ``distinct`` chunks need tokenizing.

    ``mark_starts`` takes the UTF-8 bytes of all texts and returns a boolean mask of chunk starts.
    """

    def __init__(
        self, texts: pa.Array, mark_starts: Callable[[np.ndarray], np.ndarray]
    ):
        content = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.append(mark_starts(content), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(content)
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self._by_position = encoded.indices
        self._first_of_text = np.searchsorted(chunk_offsets, text_offsets)

    def join(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Reassemble each text's token ids from those of the distinct chunks."""
        expanded = token_ids.take(self._by_position)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self._first_of_text), expanded.values
        )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to a NumPy array of Python ``bytes``."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]

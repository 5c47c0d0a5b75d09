"""Score and filter documents by length and repetition.

A suffix array over a document's words makes identical passages adjacent. Each interval of its
longest common prefix (LCP) array is one repeated passage, so the longest repeat starting at a word
is the deepest interval containing that word's suffix. The spans of maximal repeats are merged, and
thresholds apply to both their fraction of the text and the longest repeat. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import as_bytes, map_texts, lengths_to_offsets, split_words

SYMBOLS = b"#*$%&|<>"
REPORT_TYPE = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, repeat_fraction double, longest_repeat long,
    repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. All are inclusive: a document exactly at a threshold passes."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_repeat_fraction: float = 0.4
    max_repeat_words: int = 200


def quality_report(
    text: Column | str, rules: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of quality metrics and flags. Null text is treated as empty and rejected.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in repeats of at least ``phrase_words``, including the first occurrence.
    ``base_failed`` is true if there are too few words or too many repeated words.

    ``repeat_spans`` are the word ranges (end exclusive) covered by repeats of at least
    ``passage_words``, and ``repeat_fraction`` is their fraction of ``word_chars``. ``kept`` is true
    if the base rules pass and both ``repeat_fraction`` and ``longest_repeat`` are within their
    thresholds. Occurrences of a repeat may overlap.
    """
    return map_texts(text, partial(_build_quality_reports, rules=rules), REPORT_TYPE)


def filter_by_quality(
    documents: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows whose ``text`` passes the per-row quality checks, preserving all columns."""
    return documents.filter(quality_report("text", rules)["kept"])


def compute_repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated token sequence starting at each position.

    The last token must be a unique sentinel.
    """
    suffix_array, ranks = _build_suffix_array(tokens)
    lcp = np.pad(_build_lcp_array(suffix_array, ranks), 1)
    lengths = np.empty(len(tokens), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def _build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks by their first 1, 2, 4, ... tokens.

    Each prefix-doubling round sorts only the suffixes still tied, which quickly become few in prose.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int32)
    ranks = []
    keys = tokens
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())
    return suffix_array, ranks


def _build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes, by binary lifting over the ranks."""
    left, right = suffix_array[:-1], suffix_array[1:]
    pairs, tied_pairs = np.arange(len(left)), []
    for rank in ranks:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        tied_pairs.append(pairs)
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        rank, pairs = ranks[level], tied_pairs[level]
        can_extend = rank[left[pairs] + lcp[pairs]] == rank[right[pairs] + lcp[pairs]]
        lcp[pairs[can_extend]] += 2**level
    return lcp


def _repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of positions covered by maximal repeats (not a suffix of a longer repeat)."""
    positions = np.arange(len(lengths))
    is_maximal = (lengths >= min_length) & (np.diff(lengths, prepend=0) >= 0)
    return np.maximum.accumulate((positions + lengths) * is_maximal) > positions


def _build_quality_reports(texts: pa.Array, rules: QualityThresholds) -> pa.Array:
    words, text_indices = split_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    # All texts share one array: each has a disjoint token ID range and ends with a unique sentinel.
    text_offsets = lengths_to_offsets(n_words + 1)
    word_positions = np.arange(len(words)) + text_indices
    tokens = np.repeat(np.arange(len(texts)) * (len(words) + 1), n_words + 1)
    tokens[word_positions] += words.dictionary_encode().indices.to_numpy() + 1
    char_counts = np.zeros(len(tokens), np.int64)
    char_counts[word_positions] = pc.utf8_length(words).to_numpy()

    def reduce_by_text(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return reducer.reduceat(values, text_offsets[:-1], dtype=np.int64)

    lengths = compute_repeat_lengths(tokens)
    passage_mask = _repeat_coverage_mask(lengths, rules.passage_words)
    word_chars = reduce_by_text(char_counts)
    longest_repeat = reduce_by_text(lengths, np.maximum)
    n_repeat_words = reduce_by_text(_repeat_coverage_mask(lengths, rules.phrase_words))
    repeat_fraction = reduce_by_text(char_counts * passage_mask) / np.maximum(
        word_chars, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_phrase_percent * n_words
    )
    within_limits = (repeat_fraction <= rules.max_repeat_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )
    raw_texts = as_bytes(texts)
    report = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "repeat_fraction": repeat_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": _mask_to_spans(passage_mask, text_offsets),
    }
    return pa.StructArray.from_arrays(list(report.values()), list(report))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mask_to_spans(mask: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    bounds = np.flatnonzero(np.diff(mask, prepend=False))
    local_bounds = (
        bounds - text_offsets[np.searchsorted(text_offsets, bounds, "right") - 1]
    )
    spans = pa.StructArray.from_arrays(
        [local_bounds[::2], local_bounds[1::2]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(bounds[::2], text_offsets), spans)

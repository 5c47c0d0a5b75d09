"""Detect and redact credentials in text using regex patterns and entropy.

For each character class, a sliding window scans every long run of characters in that class. Its
Shannon entropy is updated incrementally as characters enter and leave, so the scan is linear in the
run length. Windows that reach the class's threshold merge into spans, unless the run is allowlisted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int


class CharacterClass(NamedTuple):
    """A character set with its ``window`` size and entropy threshold in bits per character."""

    characters: str
    window: int
    min_bits: float


class Span(NamedTuple):
    kind: str
    start: int
    end: int


ASSIGNMENT_REGEX = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_REGEX, group=2, min_chars=12),
    SecretPattern("access", r"AKIA[A-Z0-9]+", group=0, min_chars=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", group=0, min_chars=16),
)
# Hex, Base32 and Base64. About 95% of random windows reach the threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("0-9A-Z", window=20, min_bits=3.5),
    CharacterClass(r"0-9A-Za-z+/_\-", window=24, min_bits=4.0),
)
# High-entropy false positives: numbers, UUIDs, identifiers and paths made of words, integrity
# hashes of public files, placeholders, and sequential characters.
ALLOWLIST_PATTERNS = (
    r"^[0-9+/_-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^([A-Z]?[a-z]{2,}(?![a-z])|[A-Z]{2,}(?![A-Z])|[0-9]{1,4}(?![0-9A-Za-z])|[+/_-])+$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy",
    r"(?i)abcdefgh|01234567",
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. ``allowed`` suppresses only entropy spans, never pattern matches.

    A pattern's span covers just the secret by default. With ``whole_matches``, it covers the full
    regex match, such as the key name before an assigned value.
    """

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def scan(self, text: str) -> list[Span]:
        """Return all spans sorted by start offset, then by pattern order, with ``entropy`` last."""
        spans = [
            Span(rule.kind, *match.span(0 if self.whole_matches else rule.group))
            for rule in self.forms
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.min_chars
        ]
        spans += [
            Span("entropy", *span) for span in _merge_spans(self._random_windows(text))
        ]
        return sorted(spans, key=lambda span: span.start)

    def _random_windows(self, text: str) -> Iterator[tuple[int, int]]:
        for candidate in self._candidates(text):
            for characters, window_size, min_bits in self.classes:
                run_regex = re.compile(f"[{characters}]{{{window_size},}}")
                for run in run_regex.finditer(text, *candidate.span()):
                    entropies = enumerate(
                        window_entropies(run[0], window_size), run.start()
                    )
                    yield from (
                        (i, i + window_size)
                        for i, bits in entropies
                        if bits >= min_bits
                    )

    def _candidates(self, text: str) -> Iterator[re.Match]:
        if self.classes:
            characters, window_sizes, _ = zip(*self.classes)
            for run in re.finditer(
                f"[{''.join(characters)}]{{{min(window_sizes)},}}", text
            ):
                if not any(re.search(pattern, run[0]) for pattern in self.allowed):
                    yield run


def find_secret_spans(
    text: Column | str, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return an array with the ``kind``, ``start`` and ``end`` of every secret in the text.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds
    may overlap. Null or empty text has no spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(value) for value in texts.to_pylist()], _SPANS_TYPE
        )

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``replacement``, merging overlapping or adjacent spans.

    Rows are scanned independently. Null, empty and secret-free texts are left unchanged, as are all
    other columns.
    """

    def redact_text(text: str) -> str | None:
        bounds = [
            pos
            for span in _merge_spans(span[1:] for span in scanner.scan(text))
            for pos in span
        ]
        clean_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        return (
            replacement.join(text[start:end] for start, end in clean_spans)
            if bounds
            else None
        )

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, texts.to_pylist()), pa.string())

    return documents.withColumn(
        "text", F.coalesce(map_texts("text", redact_batch, "string"), "text")
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``text``."""
    # Fixed-point integers keep the running sum exact regardless of the text length.
    scale = 2**40
    weights = [
        0,
        *(
            round(count * math.log2(count) * scale)
            for count in range(1, window_size + 1)
        ),
    ]
    counts: Counter[str] = Counter()
    total = 0
    for i, incoming in enumerate(text):
        if i >= window_size:
            outgoing = text[i - window_size]
            counts[outgoing] -= 1
            total -= weights[counts[outgoing] + 1] - weights[counts[outgoing]]
        total += weights[counts[incoming] + 1] - weights[counts[incoming]]
        counts[incoming] += 1
        if i >= window_size - 1:
            yield (weights[window_size] - total) / (window_size * scale)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

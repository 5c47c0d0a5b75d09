"""Allow or block URLs by wildcard rules, all matched at once by a bit-parallel automaton.

Each rule compiles to a chain of states, one per character, and all chains are packed into one
vector of 64-bit words. Each input character advances every rule with a shift and two masks
(Shift-And with self-loops for ``*``, see Navarro and Raffinot, "Flexible Pattern Matching in
Strings", 2002). Matching never backtracks, so there are no pathological URLs or rules, and it needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_BYTES, map_texts, lengths_to_offsets

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Automata wider than this use smaller URL slices, which limits state memory to a few megabytes.
FULL_SLICE_WORDS = 16


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, applied to all paths with the prefix ``path``.

    ``?`` matches any single character and ``*`` any sequence, but neither crosses from the host
    into the path. If several rules match, the highest ``priority`` takes precedence, then the
    longest pattern, then the rule listed first.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"a rule needs a host, and a path that starts with a slash: {self}"
            )

    @property
    def pattern(self) -> str:
        return self.host + self.path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matched ``rule`` or null, and the ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to a ``?``, ``#`` or the end. Both are empty if the URL is null or lacks
    ``://``. If no rule matches, the verdict is ``default``. Rows are evaluated independently. The
    four columns overwrite existing columns of the same name, and all others pass through.
    """
    sorted_rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.pattern)))
    automaton = WildcardAutomaton(sorted_rules)
    outcomes = pa.array(
        [*[(rule.pattern, rule.verdict) for rule in sorted_rules], (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    host = F.translate(
        F.regexp_extract("url", HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    parts = {"host": host, "path": F.regexp_extract("url", HOST_AND_PATH_PATTERN, 2)}
    outcome = map_texts(
        F.concat("host", F.lit("/"), "path"),
        lambda urls: outcomes.take(automaton.first_matches(urls)),
        "rule string, verdict string",
        SLICE_BYTES * FULL_SLICE_WORDS // max(automaton.words, FULL_SLICE_WORDS),
    )
    parsed = pages.withColumns(
        {name: F.coalesce(part, F.lit("")) for name, part in parts.items()}
    )
    return parsed.withColumns({"rule": outcome["rule"], "verdict": outcome["verdict"]})


class WildcardAutomaton:
    """Shift-And automaton that matches rules against URLs formatted as ``host + "/" + path``."""

    def __init__(self, rules: Sequence[UrlRule]):
        lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
        patterns = [
            f"*.{rule.host.translate(lowercase_table)}/{rule.path}*" for rule in rules
        ]
        alphabet = sorted(set("".join(patterns)) | {"/"})
        self.words = (
            sum(len(pattern) - pattern.count("*") + 1 for pattern in patterns) // 64 + 1
        )
        # Mask row 0 is shared by all characters that appear in no rule.
        self._mask_row = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._mask_row[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._enter = np.zeros((len(alphabet) + 1, self.words), np.uint64)
        self._stay = np.zeros_like(self._enter)
        self._initial = np.zeros(self.words, np.uint64)
        self._final = np.zeros(self.words, np.uint64)
        final_states = [-1]
        for pattern in patterns:
            final_states.append(self._add_chain(pattern, final_states[-1] + 1))
        self._final_states = np.array(final_states[1:], np.int64)

    def first_matches(self, urls: pa.Array) -> np.ndarray:
        """Return the index of each URL's first matching rule, or the rule count if none matches."""
        lengths = pc.utf8_length(urls).to_numpy()
        code_points = np.frombuffer(
            "".join(urls.to_pylist()).encode("utf-32-le"), "<u4"
        )
        mask_rows = self._mask_row[np.minimum(code_points, len(self._mask_row) - 1)]
        length_order = np.argsort(lengths)
        starts = lengths_to_offsets(lengths)[length_order]
        finished_counts = np.searchsorted(
            lengths[length_order], np.arange(lengths.max(initial=0)), "right"
        )

        states = np.tile(self._initial, (len(urls), 1))
        for position, num_finished in enumerate(finished_counts):
            active = states[num_finished:]
            rows = mask_rows[starts[num_finished:] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            states[num_finished:] = (
                shifted & self._enter[rows] | active & self._stay[rows]
            )
        return self._first_final(states & self._final)[np.argsort(length_order)]

    def _add_chain(self, pattern: str, state: int) -> int:
        """Compile one pattern into states starting at ``state`` and return its final state."""
        # Also start after the leading dot, so that the host matches without a subdomain.
        _set_bit(self._initial, ..., state)
        _set_bit(self._initial, ..., state + 1)
        wildcard_rows = np.arange(len(self._enter)) != self._mask_row[ord("/")]
        for char in pattern:
            if char == "*":
                _set_bit(self._stay, wildcard_rows, state)
                continue
            state += 1
            _set_bit(
                self._enter,
                wildcard_rows if char == "?" else self._mask_row[ord(char)],
                state,
            )
            if char == "/":
                wildcard_rows = ...
        _set_bit(self._final, ..., state)
        return state

    def _first_final(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        _, lowest_bit_length = np.frexp((bits & -bits).astype(np.float64))
        rule_index = np.searchsorted(
            self._final_states, 64 * word_index + lowest_bit_length - 1
        )
        return np.where(bits != 0, rule_index, len(self._final_states))


def _set_bit(masks: np.ndarray, rows: object, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)

"""Tests for secret scanning and redaction. All keys and passwords are fake."""

from __future__ import annotations

import base64
import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.helpers import DOCUMENT_SCHEMA, generate_words
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import SecretScanner, redact_secrets, window_entropies

HEX = "9f3c07be51ad2846e0"
RANDOM_KEY = "q7Zx2Lm9Rk4Vb8Tn1Yc6Hs3Wd5Jp0GfA"


def scan_secrets(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in SecretScanner().scan(text)]


@given(st.text("abcdefg", max_size=60), st.integers(1, 12))
def test_rolling_entropy_matches_per_window_entropy(text, window_size):
    windows = [
        Counter(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    ]
    expected = [
        sum(n / window_size * math.log2(window_size / n) for n in w.values())
        for w in windows
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'😀 API_Key" : "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("passwd=twelve.chars token=eleven.char", [("assign", "twelve.chars")]),
        ("token=secret: long.enough.value", []),
        ("ſecret=long.enough.value to\u212aen=long.enough.value", []),
        ("AKIA" + "Q" * 13 + " xAKIA" + "Q" * 14, [("access", "AKIA" + "Q" * 14)]),
        (f"{HEX[:15]} z{HEX[:16]}z", [("hex", HEX[:16])]),
        (f"see {RANDOM_KEY}.", [("entropy", RANDOM_KEY)]),
        (f"{HEX}7d".upper(), [("entropy", f"{HEX}7d".upper())]),
    ],
)
def test_detects_secret_spans(text, expected):
    assert scan_secrets(text) == expected


@pytest.mark.parametrize(
    "run",
    [
        "3F7B9E21-C4D8-4A65-B0E3-7D19C5A2F864",
        "quickBrownFoxJumpsOverLazyDog",
        "usr/lib/jvm/openjdk-17/CONFIG_PATH",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allowlist_suppresses_high_entropy_false_positives(run):
    assert scan_secrets(run) == []


def test_flags_high_entropy_identifier_without_allowlist():
    assert SecretScanner(allowed=()).scan("quickBrownFoxJumpsOverLazyDog")


def test_detects_nearly_all_random_keys_inside_padding():
    rng = random.Random(0)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(500)]
    matches_per_key = [scan_secrets("A" * 99 + key + "A" * 99) for key in keys]
    assert sum(map(bool, matches_per_key)) >= 490
    assert all(
        len(text) < 60
        for matches in matches_per_key
        for kind, text in matches
        if kind == "entropy"
    )


def test_redaction_changes_only_secrets(frame):
    long_text = " ".join(generate_words(1, 200_000))
    texts = [
        None,
        "",
        "clean",
        f"é token={HEX} and {RANDOM_KEY}",
        f"{long_text} {HEX}",
    ] * 2
    expected = [
        None,
        "",
        "clean",
        "é token=[SECRET] and [SECRET]",
        f"{long_text} [SECRET]",
    ] * 2
    documents = frame(
        [(None, text, 5) for text in texts], f"{DOCUMENT_SCHEMA}, spans int"
    )
    redacted = redact_secrets(documents).collect()
    assert [tuple(row) for row in redacted] == [(None, text, 5) for text in expected]
    assert redact_secrets(documents.limit(0)).count() == 0


def test_query_reports_spans_as_code_point_offsets(spark, frame, tmp_path):
    rows = [(1, f"😀 {RANDOM_KEY} token={HEX}"), (2, None)]
    frame(rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:35:59,hex:41:59"
    assert sorted(
        map(tuple, queries.document_secrets(spark, str(tmp_path)).collect())
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"entropy:2:34,{base_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_query_spans_full_assignment_but_applies_min_length_to_value(
    spark, frame, tmp_path
):
    rows = [(1, 'é Password" : "twelve.chars" api_key=eleven.char')]
    frame(rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    [row] = queries.document_secrets(spark, str(tmp_path)).collect()
    assert tuple(row) == (
        1,
        1,
        0,
        0,
        hashlib.sha256(b"assign:2:27").hexdigest(),
        "assign:2:27",
    )

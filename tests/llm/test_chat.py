"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby

from pyspark.sql import functions as F

from tests.llm.helpers import get_final_plan
from tillhouse.llm.chat import WindowBudget, format_conversations, parse_windows
from tillhouse.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaping_removes_control_strings_and_is_reversible(frame):
    rng = random.Random(0)
    parts = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "s>",
        "INST]",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(3000)] + ["a[0] < b \\n"]
    escaped = escape(F.col("text"))
    rows = frame(zip(texts), "text string").select(escaped, unescape(escaped)).collect()
    assert [row[1] for row in rows] == texts
    assert not any(control in row[0] for row in rows for control in CONTROL_STRINGS)
    assert rows[-1][0] == texts[-1]


def test_short_conversation_fits_in_one_window(frame):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "system", "be kind"),
        (1, 1, "user", "[INST]"),
    ]
    [window] = format_conversations(frame(rows, TURN_SCHEMA)).collect()
    assert (
        window.text
        == r"<s>[SYSTEM]be kind[/SYSTEM][INST][\INST][/INST][ANSWER]😀<\/s></s>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"😀<\/s>"]


def test_windows_respect_budget_keep_system_turn_and_target_each_answer_once(
    frame, as_if_large
):
    rng, conversations = random.Random(1), {}
    for conv_id, n_turns in enumerate([1, 1, 2, 3, 5, 8, 20, 40, 41, 3000]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * n_turns
        sizes = rng.choices([1, 5, 10, 20, 45, 130], [4, 6, 6, 4, 2, 1], k=n_turns)
        sizes[0] = {1: 130, 3: 130}.get(conv_id, 10)
        texts = [f"{n}:".ljust(size, "x") for n, size in enumerate(sizes)]
        conversations[conv_id] = list(zip(roles, texts))
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        frame(rows, TURN_SCHEMA), WindowBudget(100, 30), F.length("text")
    )
    windows = parse_windows(formatted).withColumn("shown", parse_turns(F.col("text")))

    def count_tokens(turns) -> int:
        return sum(len(text) + 2 for _, text in turns)

    sorted_windows = windows.orderBy("conv_id", "window").collect()
    assert {window.conv_id for window in sorted_windows} == set(conversations)
    for conv_id, conv_windows in groupby(sorted_windows, lambda window: window.conv_id):
        turns, offset = conversations[conv_id], 0
        system_turns = turns[:1] if turns[0][0] == "system" else []
        for window in conv_windows:
            new_turns = turns[offset : offset + len(window.new_turns)]
            prefix = system_turns if offset else []
            history = turns[max(len(system_turns), offset - 30) : offset]
            while history and (
                count_tokens(history) > 30
                or count_tokens(prefix + history + new_turns) >= 100
            ):
                history = history[1:]
            assert window.shown == prefix + history + new_turns
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == count_tokens(window.shown) + 1
            assert window.n_tokens <= 100 or len(window.shown) <= len(system_turns) + 1
            offset += len(new_turns)
        assert offset == len(turns)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(formatted))


def test_edge_cases(frame):
    cases = [
        (None, 0, "assistant", None),
        (1, -5, None, "[/TEXT]"),
        (1, 0, "tool[TEXT]", "x" * 300_000),
        (1, 1, "assistant", "tie"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 1, "user", "b"),
        (1, None, "assistant", "last"),
    ]
    turns = frame(
        [(*case, 1, 2) for case in reversed(cases)],
        f"{TURN_SCHEMA}, tokens int, window int",
    )
    windows = (
        parse_windows(format_conversations(turns))
        .orderBy("conv_id", "window")
        .collect()
    )
    assert [
        (window.conv_id, *turn) for window in windows for turn in window.new_turns
    ] == [(conv_id, role or "", text or "") for conv_id, _, role, text in cases]
    assert [text for window in windows for text in window.targets] == [
        "",
        "tie",
        "last",
    ]
    assert format_conversations(turns.limit(0)).count() == 0

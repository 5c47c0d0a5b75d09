"""A chat template whose output can always be read back, as SQL expressions.

A control string inside a text gets a backslash after its first character, and one that already has
backslashes there gets one more. So no text can forge a turn, and all other text stays as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN = "<s>"
# What stands before and after the text of each role.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role is spelled out between the first two of these, and its text before the third.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_OF_TEXT = "[/TEXT]"
OPENING_MARKERS = [*(opener for opener, _ in MARKERS.values()), ROLE]
CLOSING_MARKERS = [*(closer for _, closer in MARKERS.values()), END_OF_TEXT]
CONTROL_STRINGS = [BEGIN, TEXT, *OPENING_MARKERS, *CLOSING_MARKERS]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _build_control_prefix_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, "(" + _build_control_prefix_pattern(r"\\++") + r")\\", "$1"
    )


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its markers. Neither argument may be null."""
    opener = F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))
    closer = F.lit(END_OF_TEXT)
    for name, (before, after) in MARKERS.items():
        opener = F.when(role == name, before).otherwise(opener)
        closer = F.when(role == name, after).otherwise(closer)
    return F.concat(opener, escape(text), closer)


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, as an array."""

    def parsed(turn: Column) -> Column:
        role = unescape(
            F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(ROLE) + 1))
        )
        text = F.substring_index(turn, TEXT, -1)
        for name, (opener, _) in MARKERS.items():
            opens = turn.startswith(opener)
            role = F.when(opens, name).otherwise(role)
            text = F.when(opens, F.substr(turn, F.lit(len(opener) + 1))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    body = F.substr(formatted, F.lit(len(BEGIN) + 1))
    turns = F.split(body, "|".join(map(re.escape, CLOSING_MARKERS)))
    return F.transform(F.filter(turns, lambda turn: turn != ""), parsed)


def _build_control_prefix_pattern(gap: str) -> str:
    """A pattern for the first character of a control string whose rest follows after ``gap``."""
    alternatives = []
    for first in sorted({control[0] for control in CONTROL_STRINGS}):
        rests = [
            re.escape(control[1:]) for control in CONTROL_STRINGS if control[0] == first
        ]
        alternatives.append(f"{re.escape(first)}(?={gap}(?:{'|'.join(rests)}))")
    return "|".join(alternatives)

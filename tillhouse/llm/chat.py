"""Format conversations as training windows within a token budget, using only DataFrame operations.

Prefix sums give each turn a token range. A sliding frame sized to the budget advances by a fixed
stride, and each turn is assigned to the first frame that contains its end offset. A turn that
starts before that frame gets its own window. No step needs a whole conversation, so arbitrarily
long conversations are distributed across tasks and no group is larger than a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chat_template import (
    BEGIN,
    MARKERS,
    parse_turns,
    render_turn,
    unescape,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.scratch import materialize

BYTES_PER_TOKEN = 4
TOKENS_PER_WINDOW = 1
TOKENS_PER_TURN = 2
TURN_ORDER = ("unnumbered", "turn", "role", "text")
_TURN_COLUMNS = ("conversation", *TURN_ORDER, "tokens")


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: total ``tokens`` including markers, and how many may be ``history``."""

    tokens: int = 1024
    history: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens:
            raise ValueError("history must be less than the budget, and not negative")


def format_conversations(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of complete turns.

    Each window has a ``conv_id``, an increasing ``window`` number, the formatted ``text``,
    ``n_tokens`` and ``loss_spans``. Its first ``n_repeated`` turns are context from earlier
    windows: the system turn, if the conversation starts with one, and the most recent turns that
    fit the history budget. Loss spans (zero-based code point offsets, end exclusive) cover the text
    of each non-context assistant turn, so every response contributes to the loss exactly once.
    Nothing is truncated or dropped: ``n_tokens`` exceeds the budget if and only if a single turn
    doesn't fit alongside the system turn.

    ``text_tokens`` is the token count of a row's text and defaults to one token per four bytes. A
    null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text.
    Duplicate rows are separate turns, and rows with a null ``conv_id`` form one conversation. Other
    columns are dropped.
    """
    if text_tokens is None:
        text_tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.ifnull("role", F.lit("")).alias("role"),
        F.ifnull("text", F.lit("")).alias("text"),
        (F.zeroifnull(text_tokens).cast("long") + TOKENS_PER_TURN).alias("tokens"),
    )
    totals = turns.groupBy("conversation").agg(F.sum("tokens").alias("tokens"))
    oversized = totals.filter(F.col("tokens") + TOKENS_PER_WINDOW > budget.tokens).drop(
        "tokens"
    )
    oversized_lookup = Lookup(materialize(oversized), ["conversation"])
    unsplit = oversized_lookup.join(turns, "left_anti").selectExpr(
        "*", "0L AS window", "true AS is_new"
    )
    return _render_windows(
        unsplit.unionByName(
            _expand_turns_to_windows(oversized_lookup.join(turns, "left_semi"), budget)
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's ``text``, adding its ``new_turns`` and loss ``targets``."""
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr(text, span.start + 1, span.end - span.start)),
    )
    return windows.withColumns({"new_turns": new_turns, "targets": targets})


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss targets.

    These match the input's if and only if formatting did not drop, duplicate or modify anything.
    Digests can't be partially aggregated, so unlike formatting, this collects each conversation
    into a single row.
    """
    parsed_window = F.struct("window", "new_turns", "targets")
    conversations = parse_windows(windows).groupBy("conv_id")
    aggregated = conversations.agg(
        F.sort_array(F.collect_list(parsed_window)).alias("windows"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("windows.new_turns")
    loss_text = F.array_join(F.flatten("windows.targets"), "")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return aggregated.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _expand_turns_to_windows(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per turn and ``window`` containing it, with an ``is_new`` flag."""
    cumulative = materialize(
        with_running_totals(turns, TURN_ORDER, {"tokens": "tokens"}, ["conversation"])
    )
    is_system_prompt = F.expr("role = 'system' AND running_tokens = tokens")
    system_turns = cumulative.filter(is_system_prompt)
    reserved_tokens = Lookup(
        system_turns.selectExpr("conversation", "tokens AS kept"), ["conversation"]
    )
    positioned = _assign_turn_positions(
        reserved_tokens.join(cumulative.filter(~is_system_prompt), "left"), budget
    )
    windows = materialize(
        positioned.groupBy("conversation", "window").agg(
            F.expr("min(start) AS new_from"),
            F.expr(
                f"greatest(min(start) - {budget.history}, max(end - room), 0) AS shown_from"
            ),
        )
    )
    window_prompts = Lookup(system_turns, ["conversation"]).join(windows)
    system_only = system_turns.filter("overall_tokens = tokens")
    return (
        positioned.selectExpr(*_TURN_COLUMNS, "window", "true AS is_new")
        .union(
            _get_history_turns(positioned, windows, budget).selectExpr(
                *_TURN_COLUMNS, "window", "false"
            )
        )
        .union(window_prompts.selectExpr(*_TURN_COLUMNS, "window", "new_from = 0"))
        .union(system_only.selectExpr(*_TURN_COLUMNS, "0L", "true"))
    )


def _assign_turn_positions(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's ``start`` and ``end`` offsets after the system turn and its first ``window``.

    Frame n maps to window 2n. At most one turn crosses the frame's start; it gets window 2n - 1.
    """
    column_exprs = {
        "room": f"greatest({budget.tokens - TOKENS_PER_WINDOW} - zeroifnull(kept), 1)",
        "stride": f"room - least({budget.history}, room div 2)",
        "end": "running_tokens - zeroifnull(kept)",
        "start": "end - tokens",
        "frame": "greatest(end - room + stride - 1, 0) div stride",
        "window": "2 * frame - IF(start < frame * stride, 1, 0)",
    }
    for name, expr in column_exprs.items():
        turns = turns.withColumn(name, F.expr(expr))
    return turns


def _get_history_turns(
    turns: DataFrame, windows: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Find turns between each window's ``shown_from`` and ``new_from`` via a binned range join."""
    bin_size = max(budget.history, 1)
    bins = F.expr(f"sequence(shown_from div {bin_size}, (new_from - 1) div {bin_size})")
    binned_windows = windows.filter("shown_from < new_from").withColumn(
        "stretch", F.explode(bins)
    )
    eligible_turns = turns.filter(F.col("tokens") <= budget.history)
    binned_turns = eligible_turns.selectExpr(
        *_TURN_COLUMNS, "start", "end", f"start div {bin_size} AS stretch"
    )
    joined = binned_turns.join(binned_windows, ["conversation", "stretch"])
    return joined.filter("start >= shown_from AND end <= new_from")


def _render_windows(window_turns: DataFrame) -> DataFrame:
    windows = window_turns.groupBy("conversation", "window").agg(
        F.sort_array(F.collect_list(F.struct("is_new", *TURN_ORDER))).alias("turns"),
        (F.sum("tokens") + TOKENS_PER_WINDOW).alias("n_tokens"),
        F.count_if(~F.col("is_new")).alias("n_repeated"),
    )
    rendered_turns = F.transform(
        "turns",
        lambda turn: F.struct(
            render_turn(turn.role, turn.text).alias("text"),
            (turn.is_new & (turn.role == "assistant")).alias("is_target"),
        ),
    )
    return windows.withColumn("parts", rendered_turns).select(
        "conversation.conv_id",
        "window",
        F.concat(F.lit(BEGIN), F.array_join("parts.text", "")).alias("text"),
        _compute_loss_spans(F.col("parts")).alias("loss_spans"),
        "n_tokens",
        "n_repeated",
    )


def _compute_loss_spans(rendered_turns: Column) -> Column:
    open_marker, close_marker = MARKERS["assistant"]

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.at + F.length(turn.text)
        span = F.struct(
            (acc.at + len(open_marker)).alias("start"),
            (end - len(close_marker)).alias("end"),
        )
        spans = F.when(turn.is_target, F.concat(acc.spans, F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(acc.spans).alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(len(BEGIN)).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(rendered_turns, initial, accumulate_spans, lambda acc: acc.spans)

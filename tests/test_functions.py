"""Tests that compare column expressions with exact Python reference implementations."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillhouse.functions.casts import checked_cast
from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import money_average
from tillhouse.functions.parsing import (
    blank_to_null,
    parse_or_fail,
    parse_or_null,
    build_fast_path_pattern,
)
from tillhouse.functions.ratios import exact_quotient
from tillhouse.functions.text import normalize_text
from tillhouse.session import session_settings

# Maps each numeric SQL type to its scale and the range of its unscaled values.
NUMBER_TYPES = {
    "int": (0, range(-(2**31), 2**31)),
    "bigint": (0, range(-(2**63), 2**63)),
    "decimal(10,2)": (2, range(1 - 10**10, 10**10)),
    "decimal(18,2)": (2, range(1 - 10**18, 10**18)),
}
WHOLE_PARTS = [
    0,
    2,
    2**31 - 1,
    2**31,
    2**63 - 1,
    2**63,
    *(10**n - 1 for n in range(7, 41)),
]
NUMBER_TEXTS = [
    f"{sign}{whole}{fraction}"
    for sign in ("", "-", " +00")
    for whole in WHOLE_PARTS
    for fraction in (
        "",
        ".49 ",
        ".5",
        ".005",
        ".994",
        ".995",
        "." + "4" * 60,
        "." + "9" * 60,
    )
] + [
    "",
    " ",
    ".5",
    "5.",
    "1e3",
    "\t1",
    "1\n",
    "1 2",
    "--1",
    "NaN",
    "1,5",
    "٣",
    "0" * 50 + "7",
]
DATE_TEXTS = [
    f"{month:0{width}}/{day:0{width}}/{year}"
    for year in ("0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999")
    for month in range(14)
    for day in (0, 1, 10, 28, 29, 30, 31, 32)
    for width in (1, 2)
] + [
    "",
    " 5/4/2021 ",
    "2021-05-04",
    "5/4/21",
    "5/4/20211",
    "005/4/2021",
    "5/4/2021 1:00",
]
ANY_CENTS = st.integers(1 - 10**18, 10**18 - 1)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def round_half_away_from_zero(value: Fraction) -> int:
    return floor(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)


def parse_expected_number(
    text: str, sql_type: str, round_integers: bool
) -> Decimal | None:
    scale, bounds = NUMBER_TYPES[sql_type]
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    if "." in text and not scale and not round_integers:
        return None
    unscaled = round_half_away_from_zero(Fraction(text) * 10**scale)
    return Decimal(unscaled).scaleb(-scale) if unscaled in bounds else None


def parse_expected_date(text: str) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text.strip(" "))
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def parse_with_spark(frame, texts, sql_type, round_integers=True):
    df = frame([(text,) for text in texts], "text string")
    fast_path_expr = (
        rf"text RLIKE r'\A{build_fast_path_pattern(sql_type, round_integers)}\z'"
    )
    parse_expr = parse_or_null("text", sql_type, round_integers)
    return df.selectExpr("text", parse_expr, fast_path_expr).collect()


@pytest.mark.parametrize("round_integers", [True, False])
@pytest.mark.parametrize("sql_type", NUMBER_TYPES)
def test_number_parsing_rounds_half_away_from_zero_or_returns_null(
    frame, sql_type, round_integers
):
    rows = parse_with_spark(frame, NUMBER_TEXTS, sql_type, round_integers)
    for text, value, matches_fast_path in rows:
        assert value == parse_expected_number(text, sql_type, round_integers), text
        assert value is not None or not matches_fast_path, text
    assert any(matches_fast_path for _, _, matches_fast_path in rows)


def test_date_parsing_returns_valid_date_or_null(frame):
    for text, value, matches_fast_path in parse_with_spark(frame, DATE_TEXTS, "date"):
        assert value == parse_expected_date(text), text
        expect_fast_path = (
            bool(value) and value.year >= 1000 and (value.month, value.day) != (2, 29)
        )
        assert matches_fast_path == expect_fast_path, text


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_errors_include_column_and_value_regardless_of_ansi_mode(spark, frame, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = frame([("12,5", 2**40)], "price string, units bigint")
        with pytest.raises(PySparkException, match='price is malformed .*"12,5"'):
            df.selectExpr(parse_or_fail("price", "decimal(18,2)")).collect()
        with pytest.raises(PySparkException, match=f"units does not fit int: {2**40}"):
            df.selectExpr(checked_cast("units", "int")).collect()


def test_trims_only_spaces_and_lowercases_only_ascii(frame):
    df = frame([("  ",), (" \tÄB ",), (None,)], "text string")
    result = df.select(F.expr(blank_to_null("text")), normalize_text("text")).collect()
    assert result == [(None, ""), ("\tÄB", "\tÄb"), (None, None)]


@few_examples
@given(st.lists(st.tuples(ANY_CENTS, st.integers(1, 10**13)), min_size=50))
def test_money_average_avoids_double_rounding(frame, generated_groups):
    groups = [
        (1, 2),
        (-1, 2),
        (1_000_000, 2_000_001),
        (10**12, 2 * 10**12 + 1),
        *generated_groups,
    ]
    rows = [(Decimal(cents).scaleb(-2), count) for cents, count in groups]
    averages_df = frame(rows, "total decimal(28,2), n bigint").select(
        money_average("total", "n")
    )
    expected = [
        round_half_away_from_zero(Fraction(cents, count)) for cents, count in groups
    ]
    assert [average * 100 for (average,) in averages_df.collect()] == expected


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**17)), min_size=30
    )
)
def test_exact_quotient_preserves_fraction_ordering(frame, generated_pairs):
    pairs = [(1, 3), (2, 6), (-1, 3), (10**16, 3 * 10**16 + 1), *generated_pairs]
    df = frame(
        [(Decimal(total), count) for total, count in pairs], "t decimal(34,0), n bigint"
    )
    sort_keys = [key for (key,) in df.select(exact_quotient("t", "n")).collect()]
    fractions = [Fraction(*pair) for pair in pairs]
    assert [sorted(sort_keys).index(key) for key in sort_keys] == [
        sorted(fractions).index(x) for x in fractions
    ]


def test_month_numbers_are_consecutive_across_year_boundary(frame):
    dates_df = frame([(date(2021, 12, 31),), (date(2022, 1, 9),)], "sale_date date")
    month_numbers_df = dates_df.select(month_number().alias("n"))
    december, january = month_numbers_df.select("n", month_start("n")).collect()
    assert january[0] - december[0] == 1
    assert (december[1], january[1]) == (date(2021, 12, 1), date(2022, 1, 1))

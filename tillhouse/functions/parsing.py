"""Strict parsing of numbers and dates from strings.

Spark's casts accept formats that are invalid in the sources (``1e3``, ``.5``, tab padding), so
each value's format is validated before casting. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from tillhouse.functions.casts import fail_on_invalid_conversion

NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
MONTH_DAY_YEAR_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"

# Casting a string to decimal rounds half away from zero; casting to an integer type doesn't.
INTEGER_DECIMAL_TYPES = {"int": "decimal(10,0)", "bigint": "decimal(19,0)"}

# Maximum number of integer digits guaranteed not to overflow each type, even after rounding up.
SAFE_DIGITS = {"int": 9, "bigint": 18, "decimal(10,2)": 7, "decimal(18,2)": 15}
# Month/day combinations that are valid in every year.
SAFE_MONTH_DAYS = (
    "(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1[0-9]|2[0-8])",
    "(?:0?[13-9]|1[0-2])/(?:29|30)",
    "(?:0?[13578]|1[02])/31",
)


def is_number(text: str) -> str:
    """Return SQL that checks if ``text`` is an optional sign, digits and an optional fraction."""
    return f"{text} RLIKE r'{NUMBER_PATTERN}'"


def build_fast_path_pattern(sql_type: str, round_integers: bool = True) -> str:
    """Build a regex for common values that ``parse_or_null`` is guaranteed to accept.

    Concatenated, these patterns validate a whole row in one match with no casts. Only the few rows
    that don't match, such as those with an invalid value or a leap day, need per-column validation.
    """
    if sql_type == "date":
        return f" *+(?:{'|'.join(SAFE_MONTH_DAYS)})/[1-9][0-9]{{3}} *+"
    allow_fraction = round_integers or sql_type not in INTEGER_DECIMAL_TYPES
    fraction_pattern = r"(?:\.[0-9]++)?+" if allow_fraction else ""
    return f" *+[+-]?+[0-9]{{1,{SAFE_DIGITS[sql_type]}}}+{fraction_pattern} *+"


def convert(text: str, sql_type: str) -> str:
    """Return SQL that casts format-validated ``text`` to ``sql_type``, or null if out of range."""
    if sql_type == "date":
        year_sql = f"substring_index(trim({text}), '/', -1)"
        month_day_sql = f"replace(substring_index(trim({text}), '/', 2), '/', '-')"
        text = f"concat({year_sql}, '-', {month_day_sql})"
    elif sql_type in INTEGER_DECIMAL_TYPES:
        text = f"try_cast({text} AS {INTEGER_DECIMAL_TYPES[sql_type]})"
    return f"try_cast({text} AS {sql_type})"


def parse_or_null(text: str, sql_type: str, round_integers: bool = True) -> str:
    """Return SQL that parses ``text`` as ``sql_type``, or null if it is malformed or out of range.

    Numbers round half away from zero. If ``round_integers`` is false, values for integer types
    must not contain a decimal point.
    """
    if sql_type == "date":
        pattern = MONTH_DAY_YEAR_PATTERN
    elif sql_type in INTEGER_DECIMAL_TYPES and not round_integers:
        pattern = INTEGER_PATTERN
    else:
        pattern = NUMBER_PATTERN
    return f"IF({text} RLIKE r'{pattern}', {convert(text, sql_type)}, NULL)"


def parse_or_fail(column: str, sql_type: str) -> str:
    """Like ``parse_or_null``, but invalid input fails the job with the column name and value."""
    message_sql = f"concat('{column} is malformed or does not fit {sql_type}: \"', {column}, '\"')"
    return fail_on_invalid_conversion(
        parse_or_null(column, sql_type), column, message_sql
    )


def blank_to_null(text: str) -> str:
    """Return SQL that trims ``text`` and converts an empty result to null."""
    return f"IF(trim({text}) = '', NULL, trim({text}))"

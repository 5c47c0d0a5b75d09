"""Ratios, percent changes and exact comparison of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def percent_change(current: str, previous: str) -> Column:
    """Return the percent change from ``previous`` to ``current``; null if ``previous`` is zero."""
    return safe_divide(F.col(current) - F.col(previous), previous) * 100


def exact_quotient(numerator: str, denominator: str) -> Column:
    """Return a struct that sorts and compares exactly like ``numerator / denominator``.

    It holds the floor of the quotient and its first 36 decimal places, computed by long division.
    This distinguishes any two fractions with denominators below 10^18, which doubles may not.
    """
    integer_part, remainder = _floor_division(numerator, denominator)
    first_digits, remainder = _floor_division(f"{remainder} * {10**18}BD", denominator)
    next_digits, _ = _floor_division(f"{remainder} * {10**18}BD", denominator)
    return F.expr(
        f"struct({integer_part} AS whole, {first_digits} AS first_digits, {next_digits} AS next_digits)"
    )


def fixed_point_quotient(numerator: str, denominator: str) -> Column:
    """Return ``floor(numerator / denominator * 10^16)``, so means sum exactly in any order."""
    integer_part, remainder = _floor_division(numerator, denominator)
    fraction_digits, _ = _floor_division(f"{remainder} * {10**16}BD", denominator)
    return F.expr(f"{integer_part} * {10**16}BD + {fraction_digits}")


def _floor_division(numerator: str, denominator: str) -> tuple[str, str]:
    """Return SQL for the quotient and remainder of an integral decimal over a positive integer."""
    remainder = f"CAST(pmod({numerator}, {denominator}) AS decimal(18,0))"
    return f"(({numerator} - {remainder}) div {denominator})", remainder


def _as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")

"""Exact arithmetic on monetary amounts with two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.casts import checked_cast

MONEY_TYPE = "decimal(18,2)"


def as_money(column: str) -> Column:
    """Cast a summed column back to ``MONEY_TYPE``, keeping its name. Overflow fails the job."""
    return F.expr(f"{checked_cast(column, MONEY_TYPE)} AS {column}")


def to_cents(amount: str) -> str:
    """Return SQL that converts a two-decimal amount to whole cents without losing precision."""
    return f"CAST(CAST({amount} AS decimal(34,2)) * 100 AS decimal(34,0))"


def money_average(total: str, count: str) -> Column:
    """Return ``total / count`` rounded once to cents, half away from zero.

    Spark's ``avg`` first rounds to six decimal places, which can push a large group's mean across
    the half-cent boundary. Integer division avoids this double rounding.
    """
    cents_sql = f"(2 * abs({to_cents(total)}) + {count}) div (2 * {count})"
    return F.expr(
        f"CAST(IF({total} < 0, -1, 1) * ({cents_sql}) * 0.01 AS {MONEY_TYPE})"
    )

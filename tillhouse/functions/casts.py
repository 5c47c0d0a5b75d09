"""Strict casts that raise on invalid values, whether or not ANSI mode is enabled."""

from __future__ import annotations


def checked_cast(column: str, sql_type: str) -> str:
    """Return SQL that casts ``column`` and raises with the column name and value on overflow."""
    message_sql = (
        f"concat('{column} does not fit {sql_type}: ', CAST({column} AS string))"
    )
    return fail_on_invalid_conversion(
        f"try_cast({column} AS {sql_type})", column, message_sql
    )


def fail_on_invalid_conversion(
    converted_sql: str, original_sql: str, message_sql: str
) -> str:
    """Wrap ``converted_sql`` to raise ``message_sql`` if a non-null value is converted to null."""
    return f"coalesce({converted_sql}, IF({original_sql} IS NULL, NULL, raise_error({message_sql})))"


def require_not_null(value_sql: str, column: str) -> str:
    """Wrap ``value_sql`` to raise an error if it evaluates to null."""
    return f"coalesce({value_sql}, raise_error('{column} must not be null'))"

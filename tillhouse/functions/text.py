"""String helpers for matching spelling variants of a key."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def is_not_blank(column: str) -> Column:
    """Return whether the string contains a non-space character, or null for null input."""
    return F.trim(column) != ""

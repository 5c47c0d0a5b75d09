"""Top-N rankings. Each task keeps only its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(
    df: DataFrame,
    n: int,
    by: str,
    ties: str,
    rank_col: str = "rank_in_section",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` rows with the highest ``by``, overall or per ``within`` group.

    Ranks start at 1 and are unique, with ascending ``ties`` as the tiebreaker.
    """
    sort_cols = [F.desc_nulls_last(by), F.asc_nulls_last(ties)]
    if not within:
        df = df.orderBy(*sort_cols).limit(n)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_cols))
    # Spark turns this filter into a per-group limit on both sides of the window's shuffle.
    return df.select(rank.alias(rank_col), "*").filter(F.col(rank_col) <= n)

"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs as a small job over ``df`` alone (limited to
    ``max_rows + 1`` rows). Over the bound the caller's join stays a shuffle
    join, which adaptive execution may still turn into a broadcast from the
    measured shuffle size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame, bound_rows: int, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows fits, with no job run.

    Used where the row count is bounded by construction, such as top-k rows
    per window over a fixed time range.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df

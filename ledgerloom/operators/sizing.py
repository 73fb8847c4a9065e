"""Broadcasts behind a measured size.

A broadcast copies a table into every executor.  It is only safe when the
table's size is known to stay small; these helpers measure it first and
fall back to a shuffle join beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs one small job over ``df``; pass an aggregated or otherwise
    reduced table, not raw data."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

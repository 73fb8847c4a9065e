"""Reconciliation of an extract against a master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_merge(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_cols: Sequence[str],
    flag: str = "in_master",
    missing: str = "",
) -> DataFrame:
    """Pair each left row with the right row of the same key, as a sorted merge
    of two inputs unique on the key would.  Right columns are ``missing`` when
    the right side lacks the key, and ``flag`` tells which case applies.

    Both sides should be unique on ``key`` (see ``keep_first``); their
    aggregations already hash-partition them on it, so the join adds no
    shuffle of its own."""
    r = right.select(F.col(key), *[F.col(c) for c in right_cols], F.lit(True).alias(flag))
    joined = left.join(r, key, "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in right_cols],
        F.coalesce(F.col(flag), F.lit(False)).alias(flag),
    )


def all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when every pair is equal (NULL if a side is NULL)."""
    cond = None
    for a, b in pairs:
        c = a == b
        cond = c if cond is None else cond & c
    return cond


def some_differs(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when some pair has both sides present and different."""
    cond = None
    for a, b in pairs:
        c = a.isNotNull() & b.isNotNull() & (a != b)
        cond = c if cond is None else cond | c
    return cond

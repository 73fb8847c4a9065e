"""De-duplication that is deterministic.

``dropDuplicates`` keeps an arbitrary row per key.  Record jobs need the
first row in file order, so :func:`keep_first` takes an explicit order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order_by`` tuple.

    Runs as an aggregation of the minimum struct (order columns first), so each
    map task already reduces a key to one row before the shuffle.  A key that
    holds a large share of all rows therefore costs one row per task on the
    wire, not a skewed partition.  ``order_by`` must be unique within a key."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order_by) + rest]).select(
        *df.columns
    )


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row with its number of occurrences (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))

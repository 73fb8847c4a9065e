"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`number_rows` instead range-partitions and sorts the data, checkpoints
it to the shared folder (so partitions and their order are fixed even if a
task is retried), counts rows per partition, and adds each partition's
offset to the row's position inside it.  Only the per-partition counts, one
row per partition, are shared with every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sort_fixed(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and checkpoint: the result keeps its partitions and row order for
    every later read."""
    shared_dir(df.sparkSession)
    return df.orderBy(*order_by).checkpoint(eager=True)


def number_sorted(df: DataFrame, name: str = "seq", start: int = 1) -> DataFrame:
    """Number the rows of a checkpointed, sorted DataFrame in its order."""
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ID_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + local + F.lit(start)).alias(name), *df.columns
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "seq", start: int = 1) -> DataFrame:
    """``df`` with a 1-based (by default) position in ``order_by`` order.
    ``order_by`` should make the order total, or ties are numbered arbitrarily."""
    return number_sorted(sort_fixed(df, order_by), name, start)

"""Reshaping: repeating groups to rows, and feeds to one schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unpivot_slots(
    df: DataFrame,
    fields: Sequence[str],
    slots: int,
    keep: Sequence[str] = (),
    slot_col: str = "slot",
) -> DataFrame:
    """Turn columns ``<field><i>`` for i = 1..slots into one row per slot.

    The repeating group becomes an array of structs that is exploded in the
    same stage as the scan: one pass over the table, however many slots."""
    groups = F.array(
        *[
            F.struct(F.lit(i).alias(slot_col), *[F.col(f"{f}{i}").alias(f) for f in fields])
            for i in range(1, slots + 1)
        ]
    )
    return df.select(*keep, F.inline(groups))


def align_schema(df: DataFrame, schema: StructType, values: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: columns it has are cast, constants in
    ``values`` are filled in, and every other column is a typed NULL.  Casting
    first keeps a union from widening a text column to a number."""
    values = values or {}
    cols = []
    for f in schema.fields:
        if f.name in values:
            c = values[f.name]
        elif f.name in df.columns:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_feeds(feeds: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Concatenate feeds already aligned to ``schema``, by column name."""
    out = align_schema(feeds[0], schema)
    for f in feeds[1:]:
        out = out.unionByName(align_schema(f, schema))
    return out

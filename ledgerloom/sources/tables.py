"""Parquet table access.

Tables live as ``<root>/<name>.parquet``.  Readers take an optional schema so
identifiers with leading zeros are never inferred as numbers, and the
snapshot reader filters on the partition column so Spark prunes partitions
(or Parquet row groups) instead of reading the whole feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import date_lit


def table_path(root: str, name: str) -> str:
    """Where the table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """A Parquet table, optionally with a declared schema and a column list."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_snapshot(
    spark: SparkSession,
    root: str,
    name: str,
    snap: dt.date,
    column: str = "snap_date",
    schema: StructType | None = None,
) -> DataFrame:
    """Only the rows of one snapshot; the predicate reaches the scan."""
    return read_table(spark, root, name, schema).where(F.col(column) == date_lit(snap))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path``; by default ``path`` must not exist yet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

"""Small helpers that all document operators share.

Operators keep the caller's columns in one struct while they work, so an
input column can have any name without meeting one of theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import run_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"

ROW = "row"


def packed(df: DataFrame, keep: Sequence[str] | None = None, **columns: Column | str) -> DataFrame:
    """The rows of ``df`` (the columns ``keep``, by default all) as one struct column,
    beside the named working columns."""
    own = F.struct(*[df[f"`{c}`"] for c in (df.columns if keep is None else keep)]).alias(ROW)
    return df.select(own, *[(df[f"`{c}`"] if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The packed columns again, then ``added``.  An added column replaces an
    input column of the same name (names compare without case)."""
    taken = {name.lower() for name in added}
    own = [f for f in df.schema[ROW].dataType.names if f.lower() not in taken]
    return df.select(*[F.col(ROW).getField(f).alias(f) for f in own], *added)


def text_or_empty(column: Column | str) -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a non-null text: maximal runs without a separator."""
    inner = F.btrim(text, F.lit(SEPARATORS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SEPARATOR_PATTERN))


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a table and let Spark delete the shuffle files of its plan at once: nothing reads them again."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def written(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once under the shared folder and read back.  It is then not
    computed again, and losing an executor loses nothing of it."""
    path = run_dir(df.sparkSession, name)
    _write(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[tuple[Callable[..., DataFrame], Callable[..., None]]]:
    """Two functions: one like :func:`written`, and one that deletes a table the first has made, or one partition of it (its
    folder's name).  What is left is deleted at the end, so write the result with :func:`written` before."""
    paths: dict[int, tuple[DataFrame, str]] = {}

    def write(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        path = run_dir(spark, name)
        _write(df, path, partition_by)
        table = spark.read.schema(df.schema).parquet(path)
        paths[id(table)] = table, path
        return table

    def delete(table: DataFrame, partition: str = "") -> None:
        path = paths[id(table)][1] if partition else paths.pop(id(table))[1]
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{partition}" if partition else path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    try:
        yield write, delete
    finally:
        for table, _ in list(paths.values()):
            delete(table)

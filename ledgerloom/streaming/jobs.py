"""Streaming jobs: flatten, anniversary reset, exception consolidation and the
keyed address updates kept current per reference."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerloom.functions.dates import date_lit
from ledgerloom.plans import addresses as A
from ledgerloom.plans import exceptions as X
from ledgerloom.plans import master as M
from ledgerloom.plans import phones as P
from ledgerloom.session import run_dir
from ledgerloom.sources.staging import staged_output

UPDATE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in A.UPDATE_COLUMNS]
    + [StructField("in_master", BooleanType()), StructField("is_update", BooleanType())]
)

# Files per micro-batch: bounds the work of one batch while keeping the
# number of batches (each with fixed overhead) reasonable.
DEFAULT_FILES_PER_TRIGGER = 64


def table_source(root: str, name: str) -> str:
    """A stream source path for a table given as ``<root>/<name>.parquet``: a
    glob, so the table may be one file or a folder that keeps receiving files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


# Default trigger: process everything available, then stop.  Pass e.g.
# {"processingTime": "1 minute"} to keep a job running.
DRAIN = {"availableNow": True}


def _append(df: DataFrame, out: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start(f"{out}/table")
    )


def drain(q: StreamingQuery) -> None:
    """Wait for a query started with the default trigger to finish; re-raise
    its failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- flatten


def flatten_stream(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the flattened rows of every arriving extract file to ``out/table``."""
    wide = _stream(spark, source, A.EXTRACT_SCHEMA, files_per_trigger)
    return _append(A.flatten_slots(wide), out, f"flatten -> {out}", trigger)


def run_flatten_addresses_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten the extract as a stream until all available files are consumed."""
    out = out or run_dir(spark, "flatten_addresses_stream")
    drain(flatten_stream(spark, table_source(root, "acct_extract"), out))
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------- anniversary


def anniversary_stream(
    spark: SparkSession,
    source: str,
    out: str,
    batch: dt.date,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the reset rows of every arriving phone file.  Late rows are just
    rows of a later file: the filter depends on nothing but the row itself."""
    schema = P.PHONE_SCHEMA
    phones = _stream(spark, source, schema, files_per_trigger)
    return _append(P.anniversary_rows(phones, batch), out, f"anniversary -> {out}", trigger)


def run_anniversary_reset_stream(
    spark: SparkSession, root: str, batch: dt.date | None = None, out: str | None = None
) -> DataFrame:
    """The anniversary reset as a stream until all available files are consumed."""
    batch = batch or P.latest_update(spark, root)
    out = out or run_dir(spark, "anniversary_reset_stream")
    drain(anniversary_stream(spark, table_source(root, "phone_records"), out, batch))
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------- exceptions


def exceptions_stream(
    spark: SparkSession,
    not_found_source: str,
    matched_source: str,
    tags_source: str,
    out: str,
    snap: dt.date,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each distinct exception row once, whichever feed and batch brings it.

    The rows go through a streaming aggregation on all eleven columns that
    keeps, per distinct row, the first and the last micro-batch time it was
    seen.  Aggregation combines copies inside each task before the shuffle,
    so a row repeated a huge number of times costs one row per task.  In
    update mode a batch emits the rows it touched; those whose first and last
    time are both this batch's are new and are appended.  Each batch writes
    its own folder of the output table (overwritten if the batch is replayed
    after a restart), so no row is lost or written twice."""
    nf = _stream(spark, not_found_source, X.NOT_FOUND_SCHEMA, files_per_trigger).where(
        F.col("snap_date") == date_lit(snap)
    )
    ma = _stream(spark, matched_source, X.MATCHED_SCHEMA, files_per_trigger).where(
        F.col("snap_date") == date_lit(snap)
    )
    tg = _stream(spark, tags_source, X.TAGS_SCHEMA, files_per_trigger)
    rows = X.not_found_rows(nf).unionByName(X.name_discrepancies(ma)).unionByName(X.tag_rows(tg))
    # current_timestamp() is the micro-batch's time, the same for all its rows.
    stamped = rows.withColumn("_seen", F.current_timestamp())
    seen = stamped.groupBy(*X.EXCEPTION_COLUMNS).agg(
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")
    )

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(*X.EXCEPTION_COLUMNS)
        new.write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    return (
        seen.writeStream.queryName(f"exceptions -> {out}")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("update")
        .foreachBatch(append_new)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def run_consolidate_exceptions_stream(
    spark: SparkSession, root: str, snap: dt.date | None = None, out: str | None = None
) -> DataFrame:
    """Consolidate the exception feeds as streams, each distinct row once."""
    snap = snap or X.latest_snapshot(spark, root)
    out = out or run_dir(spark, "consolidate_exceptions_stream")
    q = exceptions_stream(
        spark,
        table_source(root, "resign_notfound"),
        table_source(root, "resign_matched"),
        table_source(root, "tag_errors"),
        out,
        snap,
    )
    drain(q)
    return read_exception_table(spark, out)


def read_exception_table(spark: SparkSession, out: str) -> DataFrame:
    """The rows the exception stream has appended so far."""
    return spark.read.schema(X.EXCEPTION_SCHEMA).parquet(f"{out}/table").select(*X.EXCEPTION_COLUMNS)


# ---------------------------------------------------------------- keyed updates


def address_updates_stream(
    spark: SparkSession,
    source: str,
    master_lines: DataFrame,
    out: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the keyed updates as extract files arrive.

    The stream keeps, per reference, the row with the smallest (rec_no, slot) seen so
    far.  Each batch compares the references it changed with the master and appends
    them in a folder of its own, also those that need no update (any more).  Cost
    follows the batch, not the table.  A batch that is replayed after a stop writes
    its folder again.  :func:`read_address_updates` gives the current table."""
    master = f"{out}/master"
    try:
        with staged_output(spark, master) as staging:
            M.first_per_addref(M.parse_master(master_lines)).write.parquet(staging)
    except FileExistsError:
        pass  # an earlier run of this stream wrote it

    def append_changed(batch: DataFrame, batch_id: int) -> None:
        merged = A.merge_with_master(batch, spark.read.parquet(master))
        rows = merged.select(*A.UPDATE_COLUMNS, "in_master", (~A.same_as_master()).alias("is_update"))
        rows.write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    first = A.recode_extract(A.flatten_slots(_stream(spark, source, A.EXTRACT_SCHEMA, files_per_trigger)))
    return (
        first.writeStream.queryName(f"updates -> {out}")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("update")
        .foreachBatch(append_changed)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_address_updates(spark: SparkSession, out: str) -> DataFrame:
    """The current updates of :func:`address_updates_stream`: each reference's newest row,
    without those that need no update.  Write the result elsewhere to compact a table of
    many batches."""
    schema = StructType([*UPDATE_SCHEMA.fields, StructField("batch", LongType())])
    rows = spark.read.schema(schema).parquet(f"{out}/table")
    fields = [c for c in UPDATE_SCHEMA.fieldNames() if c != "addref"]
    newest = rows.groupBy("addref").agg(F.max(F.struct("batch", *fields)).alias("newest"))
    current = newest.select("addref", *[F.col(f"newest.{c}").alias(c) for c in fields])
    return current.where("is_update").select(*A.UPDATE_COLUMNS, "in_master")


def run_address_updates_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the keyed updates as extract files arrive; return the current table."""
    out = out or run_dir(spark, "address_updates_stream")
    drain(address_updates_stream(spark, table_source(root, "acct_extract"), M.read_master(spark, root), out))
    return read_address_updates(spark, out)

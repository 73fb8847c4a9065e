"""Follow each resigned-staff exception from the monthly snapshot that opens it to the first one without it.

The stream keeps, for each exception, the set of snapshots that have it.  Copies of a row, the way a
snapshot is split into files, and batches that run again after a stop therefore change nothing.  Whether
an exception is resolved depends on which snapshots exist at all, also those in which nothing is wrong, so
the stream keeps their dates under a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from ledgerloom.plans import exceptions as X
from ledgerloom.session import run_dir
from ledgerloom.streaming.jobs import DEFAULT_FILES_PER_TRIGGER, DRAIN, drain, table_source

SIGHTINGS_SCHEMA = StructType([
    StructField("remarks", StringType()), StructField("staffid", StringType()),
    StructField("snaps", ArrayType(DateType())), StructField("batch", LongType())])


def sightings(not_found: DataFrame, matched: DataFrame) -> DataFrame:
    """The snapshots of each exception (``remarks``, ``staffid``), and under NULLs those of all rows."""
    named = matched.select(
        F.when(F.col("hrname") != F.col("custname"), F.col("staffid")).alias("staffid"),
        F.lit(X.REMARK_NAME_DISCREPANCY).alias("remarks"), "snap_date")
    rows = not_found.select("staffid", "remarks", "snap_date").unionByName(named)
    staffid = F.nullif(F.trim("staffid"), F.lit(""))
    remarks = F.when(staffid.isNotNull(), F.trim(F.coalesce("remarks", F.lit(""))))
    nothing = F.lit(None).cast("string")
    both = F.array(F.struct(remarks.alias("remarks"), staffid.alias("staffid")),
                   F.struct(nothing.alias("remarks"), nothing.alias("staffid")))
    # A set holds one date a month at most, and each task reduces its rows to sets before the shuffle.
    return rows.select("snap_date", F.inline(both)).groupBy("remarks", "staffid").agg(F.collect_set("snap_date").alias("snaps"))


def lifecycle_stream(
    spark: SparkSession,
    not_found_source: str,
    matched_source: str,
    out: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the snapshots of every exception as the feeds arrive; :func:`read_lifecycles` gives the result.

    Each batch writes the exceptions it touched to a folder of its own, which it writes again if it
    is repeated after a stop."""
    def feed(path: str, schema: StructType) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)

    def write_touched(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    seen = sightings(feed(not_found_source, X.NOT_FOUND_SCHEMA), feed(matched_source, X.MATCHED_SCHEMA))
    return (
        seen.writeStream.queryName(f"exception lifecycles -> {out}")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("update")
        .foreachBatch(write_touched)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_lifecycles(spark: SparkSession, out: str) -> DataFrame:
    """One row for each exception and unbroken run of snapshots that have it: the first of them (``opened``)
    and the first one after them (``resolved``, NULL while the exception is open)."""
    table = spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{out}/table")
    newest = table.groupBy("remarks", "staffid").agg(F.max_by("snaps", "batch").alias("snaps"))
    # One row with a date a month, read once.
    all_snaps = newest.where("staffid is null").first()
    calendar = F.array(*[F.lit(d.isoformat()).cast("date") for d in sorted(all_snaps.snaps)]) if all_snaps else F.array().cast("array<date>")
    has = F.transform(calendar, lambda d: F.array_contains("snaps", d))
    at = lambda i: F.coalesce(F.get("has", i), F.lit(False))
    places = F.sequence(F.lit(0), F.size("calendar") - 1)
    runs = newest.where("staffid is not null").withColumns({"calendar": calendar, "has": has}).select(
        "remarks", "staffid", "calendar",
        F.filter(places, lambda i: at(i) & ~at(i - 1)).alias("firsts"),
        F.filter(places, lambda i: at(i) & ~at(i + 1)).alias("lasts"))
    runs = runs.select("remarks", "staffid", "calendar", F.inline(F.arrays_zip("firsts", "lasts")))
    return runs.select("remarks", "staffid", F.get("calendar", F.col("firsts")).alias("opened"),
                       F.get("calendar", F.col("lasts") + 1).alias("resolved"))


def run_exception_lifecycle_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Follow the exceptions of all snapshots that have arrived."""
    out = out or run_dir(spark, "exception_lifecycles")
    drain(lifecycle_stream(spark, table_source(root, "resign_notfound"), table_source(root, "resign_matched"), out))
    return read_lifecycles(spark, out)

"""Anniversary reset of phone records.

Records last updated on the batch date's day and month in an earlier year
get their prompt counter reset.  The date test runs on the raw year, month
and day columns so Parquet can skip row groups; impossible dates are set
aside instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerloom.functions.dates import anniversary_of, date_from_parts, date_lit, parts_form_date
from ledgerloom.operators.dedupe import count_copies
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_table, write_table

PHONE_COLUMNS = [
    "bankno", "applcode", "custno", "phonetype", "phonepac", "phoneprev", "indorg",
    "firstdate", "promptno", "promtsource", "promptdate", "prompttime", "updsource",
    "updtyy", "updtmm", "updtdd", "updtime", "updoper", "trxapplcode", "trxapplno", "newphone",
]

PHONE_SCHEMA = StructType(
    [StructField(c, IntegerType() if c in ("updtyy", "updtmm", "updtdd") else StringType()) for c in PHONE_COLUMNS]
)

RESET_PROMPT = "0"


def read_phones(spark: SparkSession, root: str) -> DataFrame:
    """The phone unload with its 21 columns."""
    return read_table(spark, root, "phone_records", columns=PHONE_COLUMNS)


def reset_columns() -> list:
    """The 19 output columns: counter reset, date built, new phone renamed."""
    return [
        "bankno", "applcode", "custno", "phonetype", "phonepac", "phoneprev", "indorg", "firstdate",
        F.lit(RESET_PROMPT).alias("promptno"),
        "promtsource", "promptdate", "prompttime", "updsource",
        date_from_parts("updtyy", "updtmm", "updtdd").alias("upddate"),
        "updtime", "updoper", "trxapplcode", "trxapplno",
        F.col("newphone").alias("phonenew"),
    ]


def anniversary_rows(phones: DataFrame, batch: dt.date) -> DataFrame:
    """Qualifying rows, unordered."""
    return phones.where(anniversary_of("updtyy", "updtmm", "updtdd", batch)).select(*reset_columns())


def customer_order(df: DataFrame) -> DataFrame:
    """Ascending customer number.  The remaining columns break ties, so one
    customer holding a large share of the rows is still spread over several
    range partitions instead of landing in one."""
    return df.orderBy("custno", *[c for c in df.columns if c != "custno"])


def latest_update(spark: SparkSession, root: str) -> dt.date:
    """The most recent valid last-update date in the unload: the default batch."""
    p = read_table(spark, root, "phone_records", columns=["updtyy", "updtmm", "updtdd"])
    latest = p.agg(F.max(date_from_parts("updtyy", "updtmm", "updtdd"))).first()[0]
    if latest is None:
        raise ValueError("phone_records holds no valid update date; pass the batch date explicitly")
    return latest


def backfill_rows(phones: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The reset for every batch date from start to end, tagged with the date.

    Each phone row yields its own anniversaries: one date for every later year of
    the range.  Nothing is joined, and the range can have any length."""
    if end < start:
        raise ValueError("start must not be after end")
    first = F.greatest(F.col("updtyy") + 1, F.lit(start.year))
    years = F.when(first <= end.year, F.sequence(first, F.lit(end.year)))
    valid = phones.where(parts_form_date("updtyy", "updtmm", "updtdd"))
    dated = valid.select("*", F.explode(years).alias("_year")).withColumn(
        "batch_date", date_from_parts("_year", "updtmm", "updtdd")
    )
    return dated.where(F.col("batch_date").between(date_lit(start), date_lit(end))).select("batch_date", *reset_columns())


def current_numbers(phones: DataFrame) -> DataFrame:
    """Each customer's current phone number of every phone type: the one with the latest
    update date, then the greatest update time, then the greatest number.  Records
    without a number or a real update date don't count."""
    dated = phones.select(
        F.trim("custno").alias("custno"), F.trim("phonetype").alias("phonetype"), F.trim("phonepac").alias("phone"),
        date_from_parts("updtyy", "updtmm", "updtdd").alias("upddate"), "updtime",
    ).where(F.col("upddate").isNotNull() & (F.col("phone") != ""))
    latest = F.max(F.struct("upddate", "updtime", "phone")).alias("latest")
    return dated.groupBy("custno", "phonetype").agg(latest).select("custno", "phonetype", "latest.phone", "latest.upddate")


def quarantine(phones: DataFrame) -> DataFrame:
    """Rows whose date parts are missing or form no date, with the reason."""
    missing = F.col("updtyy").isNull() | F.col("updtmm").isNull() | F.col("updtdd").isNull()
    bad = ~parts_form_date("updtyy", "updtmm", "updtdd")
    reason = F.when(missing, F.lit("missing")).otherwise(F.lit("invalid"))
    return phones.where(bad).select(*PHONE_COLUMNS, reason.alias("reason"))


def duplicates(phones: DataFrame) -> DataFrame:
    """Rows the unload repeats, with their number of copies (map-side combined)."""
    return count_copies(phones.select(*PHONE_COLUMNS)).where(F.col("copies") > 1).select(
        *PHONE_COLUMNS, F.col("copies").cast("bigint")
    )


def write_by_update_day(phones: DataFrame, path: str) -> str:
    """Store the phone unload partitioned by last-update month and day.

    The daily anniversary job filters on exactly those two columns, so on this
    layout Spark reads one of 366 partitions instead of scanning the whole
    unload; the year test and the date check then run on that slice only.
    Rows are clustered by customer inside each partition, which is the order
    the job delivers.  A day with many records is spread over several files.
    Jobs read the folder like the single-file table."""
    (
        phones.hint("rebalance", F.col("updtmm"), F.col("updtdd"))
        .sortWithinPartitions("updtmm", "updtdd", "custno")
        .write.partitionBy("updtmm", "updtdd")
        .parquet(path)
    )
    return path


def update_profile(phones: DataFrame) -> DataFrame:
    """Records per last-update year and update source, with their distinct
    customers and how many carry date parts that form no date.  The distinct
    count runs as two aggregations whose first one combines each customer's
    rows inside every task, so a customer holding a large share of the unload
    does not skew the shuffle."""
    valid = parts_form_date("updtyy", "updtmm", "updtdd")
    return phones.groupBy(F.col("updtyy").alias("update_year"), "updsource").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("custno").alias("customers"),
        F.count(F.when(~valid, 1)).alias("invalid_dates"),
    )


def run_phone_update_profile(spark: SparkSession, root: str) -> DataFrame:
    """The phone unload profiled by last-update year and update source."""
    return update_profile(read_phones(spark, root))


def run_anniversary_reset(spark: SparkSession, root: str, batch: dt.date | None = None) -> DataFrame:
    """Phone records last updated on the batch day in an earlier year, counter reset, by customer."""
    batch = batch or latest_update(spark, root)
    return customer_order(anniversary_rows(read_phones(spark, root), batch))


def run_anniversary_preview(spark: SparkSession, root: str, batch: dt.date | None = None, n: int = 500) -> DataFrame:
    """First n rows in customer order: a top-n, planned without a full sort."""
    batch = batch or latest_update(spark, root)
    return customer_order(anniversary_rows(read_phones(spark, root), batch)).limit(n)


def run_anniversary_backfill(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Defaults to the 31 days ending at the latest update date."""
    end = end or latest_update(spark, root)
    start = start or end - dt.timedelta(days=min(30, (end - dt.date.min).days))
    return backfill_rows(read_phones(spark, root), start, end)


def run_phone_date_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Phone records whose update date parts form no date, written to a side table."""
    out = out or run_dir(spark, "phone_date_quarantine")
    write_table(quarantine(read_phones(spark, root)), out)
    return spark.read.parquet(out)


def run_duplicate_phone_records(spark: SparkSession, root: str) -> DataFrame:
    """Phone records the unload repeats, with their number of copies."""
    return duplicates(read_phones(spark, root))


def run_current_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current phone number of every phone type."""
    return current_numbers(read_phones(spark, root))

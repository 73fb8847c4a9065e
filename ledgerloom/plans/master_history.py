"""The address master with its history: which address was in force on any day.

The daily update runs change the master in place.  This job keeps what they overwrite, as one row
for each reference and period in which its values stayed the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_lit
from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from ledgerloom.session import run_dir
from ledgerloom.sources.staging import staged_output
from ledgerloom.sources.tables import read_table, write_table

#: The master's fields that an update run writes, with the update columns they come from.
WRITTEN_FIELDS = {"city": "town", "zip": "postcode", "statex": "state_code", "country": "country"}


def periods(first_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Each reference's values with the days from which and before which they held.

    ``first_lines`` is the master before the first run, one row a reference; ``updates`` are all
    runs' updates with their ``run_date``.  ``valid_from`` is NULL for values the master began with, and
    ``valid_to`` for those still in force.  A run that writes the values a reference already has
    begins no period."""
    width = {f.name: f.width for f in A.UPDATE_LAYOUT.fields}
    began = first_lines.select(
        "addref", F.lit(None).cast("date").alias("valid_from"), *[F.trim(c).alias(c) for c in WRITTEN_FIELDS])
    written = updates.select(
        "addref", F.col("run_date").alias("valid_from"),
        *[F.trim(F.substring(u, 1, width[u])).alias(c) for c, u in WRITTEN_FIELDS.items()])
    # A reference has one row a run at most, so no window grows with the size of an extract.
    in_turn = Window.partitionBy("addref").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*WRITTEN_FIELDS)
    changes = began.unionByName(written).withColumn("before", F.lag(values).over(in_turn))
    changes = changes.where(F.col("before").isNull() | (F.col("before") != values))
    return changes.select("addref", *WRITTEN_FIELDS, "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"))


def in_force(history: DataFrame, day: dt.date) -> DataFrame:
    """The master as the run of ``day`` left it: one row for each reference it had by then."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= date_lit(day))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > date_lit(day))
    return history.where(started & lasts).select("addref", *WRITTEN_FIELDS)


def run_address_master_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the master's history over all daily extracts as a table."""
    out = out or run_dir(spark, "address_master_history")
    parsed = M.parse_master(M.read_master(spark, root))
    updates = A.updates_history(read_table(spark, root, "acct_extract_daily"), parsed)
    with staged_output(spark, out) as staging:
        write_table(periods(M.first_per_addref(parsed), updates), staging)
    return spark.read.parquet(out)

"""Who to ask about an exception: the staff record, address and phone number behind it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import keep_first
from ledgerloom.plans import exceptions as X
from ledgerloom.plans import master as M
from ledgerloom.plans import phones as P
from ledgerloom.sources.tables import read_table

STAFF = ["staffid", "alias", "hrname"]


def staff_at_error(tags: DataFrame, matched: DataFrame) -> DataFrame:
    """Each failed tag removal beside the staff record that its customer had on that day: the first one, by
    ``staffid``, ``alias`` and ``hrname``, of the latest snapshot until then.

    A customer's records become one list with an entry per snapshot, which each error looks up.  So customers
    with very many errors are joined like any others, and no error meets more than one row."""
    first = F.min(F.struct(*[x for c in STAFF for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("first")
    snapshots = matched.where("custno is not null").groupBy("custno", "snap_date").agg(first)
    entry = F.struct("snap_date", *[F.col(f"first.{c}").alias(c) for c in STAFF])
    history = snapshots.groupBy("custno").agg(F.array_sort(F.collect_list(entry)).alias("history"))
    until = F.filter("history", lambda h: h["snap_date"] <= F.col("logged_at").cast("date"))
    then = F.get(until, F.size(until) - 1)
    return tags.select("custno", "err_code", "logged_at").join(history, "custno", "left").select(
        "custno", "err_code", "logged_at", then.alias("then")).select("custno", "err_code", "logged_at", "then.*")


def contact_sheet(exceptions: DataFrame, parsed_master: DataFrame, current_phones: DataFrame) -> DataFrame:
    """One row per customer among the exceptions: how many and why, the first master address, and the
    phone number updated last."""
    remark = F.trim("remarks")
    people = exceptions.where(F.trim("custno") != "").groupBy(F.trim("custno").alias("custno")).agg(
        F.count("*").alias("exceptions"), F.sort_array(F.collect_set(F.when(remark != "", remark))).alias("reasons"))
    address = keep_first(parsed_master.select("custno", "line_no", "city", "zip", "statex"), ["custno"], ["line_no"]).drop("line_no")
    latest = F.min(F.struct(-F.unix_date("upddate"), "phonetype", "phone")).alias("latest")
    phone = current_phones.groupBy("custno").agg(latest).select("custno", "latest.phone", "latest.phonetype")
    return people.join(address, "custno", "left").join(phone, "custno", "left")


def run_tag_errors_with_staff(spark: SparkSession, root: str) -> DataFrame:
    """Every failed tag removal with the staff record in force at that time."""
    matched = read_table(spark, root, "resign_matched", columns=["custno", "snap_date", *STAFF])
    return staff_at_error(read_table(spark, root, "tag_errors"), matched)


def run_exception_contact_sheet(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """The customers in one snapshot's exceptions, with reasons, address and phone number."""
    exceptions = X.consolidate(*X.read_feeds(spark, root, snap or X.latest_snapshot(spark, root)))
    return contact_sheet(exceptions, M.parse_master(M.read_master(spark, root)), P.current_numbers(P.read_phones(spark, root)))

"""Apply an address update file to the address master.

Every master line whose reference has an update gets the new city, state
code, state id, postcode and country written over its fields; the rest of
the line (names, address lines, what follows the country) is kept byte for byte.
Updates for references the master lacks become new lines numbered after the last one.

An update without a state code keeps the state that the line has.  A new postcode blanks the
second part of the old one, which belonged to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import STATE_CODES, map_code
from ledgerloom.functions.text import fit, pad_right
from ledgerloom.operators.sequence import number_rows
from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import write_table

# Fields an update rewrites, with the update column that supplies each.
UPDATED_FIELDS = [("city", "town"), ("statex", "state_code"), ("stateid", "state_id"),
                  ("zip", "postcode"), ("country", "country")]

STATE_IDS = {code: sid for sid, code in STATE_CODES.items()}


def _field(name: str):
    return next(f for f in M.MASTER_LAYOUT.fields if f.name == name)


def overlay_fields(line, values: dict) -> F.Column:
    """Write values over their fields' positions in a line padded to full length.  A NULL
    value leaves its field as it is."""
    out = pad_right(F.coalesce(line, F.lit("")), M.MASTER_LINE_LENGTH)
    for name, value in values.items():
        f = _field(name)
        out = F.overlay(out, F.coalesce(fit(value, f.width), F.substring(out, f.start, f.width)), f.start, f.width)
    return out


def apply_updates(master_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """The updated master: (line_no, line, change) with change 'changed',
    'added' or 'unchanged'."""
    u = updates.where(F.col("addref") != "").select(
        "addref", "custno", "town", F.nullif("state_code", F.lit("")).alias("state_code"), "postcode", "country",
        F.nullif(map_code("state_code", STATE_IDS, ""), F.lit("")).alias("state_id"),
    )
    fields = {f.name: c for f, c in zip(M.MASTER_LAYOUT.fields, M.MASTER_LAYOUT.parse("line"))}
    every = master_lines.select("line_no", "line", fields["addref"].alias("addref"), fields["zip"].alias("zip"))
    # Lines without a reference match no update; joined, they would all meet in one task.
    blank = every.where(F.coalesce(F.col("addref"), F.lit("")) == "")
    parsed = every.where(F.col("addref") != "")
    hit = parsed.join(u.withColumnRenamed("custno", "u_custno"), "addref", "left")
    new_values = {f: F.col(src) for f, src in UPDATED_FIELDS}
    changed = F.col("u_custno").isNotNull()
    second_part = F.when(F.col("postcode") != F.col("zip"), F.lit(""))
    existing = hit.select(
        "line_no",
        F.when(changed, overlay_fields(F.col("line"), {**new_values, "zip2": second_part})).otherwise(F.col("line")).alias("line"),
        F.when(changed, F.lit("changed")).otherwise(F.lit("unchanged")).alias("change"),
    ).unionByName(blank.select("line_no", "line", F.lit("unchanged").alias("change")))
    last = master_lines.agg(F.max("line_no")).first()[0] or 0
    new = u.join(parsed.select("addref").distinct(), "addref", "left_anti")
    numbered = number_rows(new, ["addref"], "n")
    added = numbered.select(
        (F.col("n") + F.lit(last)).alias("line_no"),
        overlay_fields(F.lit(""), {"custno": F.col("custno"), "addref": F.col("addref"), **new_values}).alias("line"),
        F.lit("added").alias("change"),
    )
    return existing.unionByName(added)


def run_apply_address_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the keyed updates, apply them, and write the new master table."""
    out = out or run_dir(spark, "updated_master")
    lines = M.read_master(spark, root)
    updates = A.updates_keyed(A.flatten_slots(A.read_extract(spark, root)), M.parse_master(lines))
    # Written once: the updates are used for the changed lines and for the new ones.
    write_table(updates, f"{out}/updates")
    write_table(apply_updates(lines, spark.read.parquet(f"{out}/updates")), f"{out}/master")
    return spark.read.parquet(f"{out}/master")

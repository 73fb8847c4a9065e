"""Address references that the extract lacks, found through the customer and the address itself.

Extract rows without a reference can't be matched with the master by key.  Their customer's master addresses are
the candidates.  Each field that a candidate shares with the row, or not, speaks for or against it by a weight
(Fellegi and Sunter's model).  The weights are learned from the rows whose reference is known: how often a
field agrees on the right address, and how often on another address of the customer.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import write_table

#: The fields compared: those of the extract and of the master.
COMPARED = {"town": "city", "postcode": "zip", "state_id": "stateid"}

CITY_WIDTH = 25


def candidate_pairs(rows: DataFrame, parsed_master: DataFrame) -> DataFrame:
    """``rows`` beside each master address of their customer (``found``), and whether each field agrees:
    NULL where a side is blank."""
    plain = lambda c: F.upper(F.trim(F.substring(c, 1, CITY_WIDTH)))
    master = parsed_master.where((F.col("addref") != "") & (F.col("custno") != "")).select(
        "custno", F.col("addref").alias("found"), *COMPARED.values()).distinct()
    agrees = [F.when((plain(a) != "") & (plain(b) != ""), plain(a) == plain(b)).alias(f"{a}_agrees") for a, b in COMPARED.items()]
    return rows.join(master, "custno").select(*rows.columns, "found", *agrees)


def learned_score(known: DataFrame) -> Column:
    """The log-odds that a candidate is the right one, from pairs of rows whose reference is known."""
    right = F.col("found") == F.col("addref")
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    seen = known.agg(count(right, "right"), count(~right, "wrong"), *[
        count(condition & F.col(f"{f}_agrees").isin(values), f"{f}_{name}_{what}")
        for f in COMPARED for name, condition in (("right", right), ("wrong", ~right))
        for what, values in (("agrees", [True]), ("present", [True, False]))]).first()

    def share(field: str, name: str, expected: float) -> float:
        # One more pair, split as expected, keeps shares off 0 and 1 where little is known.
        return (seen[f"{field}_{name}_agrees"] + expected) / (seen[f"{field}_{name}_present"] + 1)

    def weight(field: str) -> Column:
        on_right, on_wrong = share(field, "right", 0.9), share(field, "wrong", 0.1)
        agrees = F.col(f"{field}_agrees")
        return F.when(agrees, math.log(on_right / on_wrong)).when(~agrees, math.log((1 - on_right) / (1 - on_wrong))).otherwise(0.0)

    return reduce(add, map(weight, COMPARED), F.lit(math.log((seen["right"] + 1) / (seen["wrong"] + 1))))


def recover_references(flat: DataFrame, parsed_master: DataFrame, hide_every: int = 10) -> DataFrame:
    """One row for each flattened address without a reference: the one ``found``, or NULL where none is
    likelier right than wrong.

    To measure the result, the references of every ``hide_every``-th record are treated as missing, too;
    ``hidden_addref`` has them.  They are used for nothing else."""
    hide = (F.col("rec_no") % hide_every == 0) & (F.col("addref") != "")
    score = learned_score(candidate_pairs(flat.where(~hide & (F.col("addref") != "")), parsed_master))
    rows = flat.where(hide | (F.col("addref") == "")).withColumnRenamed("addref", "hidden_addref")
    pairs = candidate_pairs(rows, parsed_master).withColumn("against", -score).where("against <= 0")
    best = pairs.groupBy("rec_no", "slot").agg(F.min(F.struct("against", "found")).alias("best")).select("rec_no", "slot", "best.found")
    return rows.join(best, ["rec_no", "slot"], "left")


def recovery_report(recovered: DataFrame, parsed_master: DataFrame) -> DataFrame:
    """How many hidden references were found, how many of these are right, and how many of those that
    the master has for the customer came back."""
    lines = parsed_master.select("custno", F.col("addref").alias("hidden_addref"), F.lit(True).alias("in_master")).distinct()
    hidden = recovered.where("hidden_addref <> ''").join(lines, ["custno", "hidden_addref"], "left")
    right = F.col("found") == F.col("hidden_addref")
    counts = hidden.agg(F.count("*").alias("hidden"), F.count("found").alias("found"), F.count(F.when(right, 1)).alias("right"),
                        F.count("in_master").alias("in_master"), F.count(F.when(right & F.col("in_master"), 1)).alias("recovered"))
    return counts.select("*", F.try_divide("right", "found").alias("share_right"), F.try_divide("recovered", "in_master").alias("share_recovered"))


def run_recover_address_references(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find the references that extract addresses lack; write them with a report of how well hidden ones came back."""
    out = out or run_dir(spark, "recovered_references")
    parsed = M.parse_master(M.read_master(spark, root))
    write_table(recover_references(A.flatten_slots(A.read_extract(spark, root)), parsed), f"{out}/table")
    recovered = spark.read.parquet(f"{out}/table")
    write_table(recovery_report(recovered, parsed), f"{out}/report")
    return recovered.select("rec_no", "slot", "custno", (F.col("hidden_addref") != "").alias("hidden"), F.col("found").alias("addref"))

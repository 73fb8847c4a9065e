"""The best version of each address, where extracts and master contradict each other.

No source is right every time, so each counts as far as it agrees with the others.  Every source starts with
the same weight.  In each round the version with the greatest weight behind it wins its address, and a source's new
weight is the share of its rows that hold a winner.  Rounds end when the winners stay the same.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.codes import STATE_CODES, map_code
from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from ledgerloom.plans import raw_extract as R
from ledgerloom.session import shared_dir

VERSION = ["town", "postcode", "state_code"]
TOWN_WIDTH = 25

#: Sums of weights this close are equal.
TOLERANCE = 1e-9


def version_rows(rows: DataFrame, town: str, postcode: str, state_code: Column) -> DataFrame:
    """``addref`` and the version that each row with a reference gives."""
    plain = lambda c: F.upper(F.trim(c))
    return rows.where(F.col("addref") != "").select(
        "addref", plain(F.substring(town, 1, TOWN_WIDTH)).alias("town"), plain(F.col(postcode)).alias("postcode"), plain(state_code).alias("state_code"))


def best_versions(sources: list[DataFrame], max_rounds: int = 20) -> DataFrame:
    """The winning version of each ``addref`` over all ``sources`` (see :func:`version_rows`), the number of its
    ``versions`` and the winner's share of their weight, ``support``.  Neither the order of rows nor that of
    sources matters."""
    marked = reduce(DataFrame.unionByName, [s.withColumn("source", F.lit(i)) for i, s in enumerate(sources)])
    counts = [F.count(F.when(F.col("source") == i, 1)).alias(f"n{i}") for i in range(len(sources))]
    shared_dir(marked.sparkSession)
    # Equal rows of a source are one from here on, however many there are.
    versions = marked.groupBy("addref", *VERSION).agg(*counts).checkpoint()
    totals = versions.agg(*[F.sum(f"n{i}") for i in range(len(sources))]).first()
    weights, before = [1.0] * len(sources), None
    same = Window.partitionBy("addref")
    for _ in range(max_rounds):
        weight = reduce(add, [F.col(f"n{i}") * F.lit(w) for i, w in enumerate(weights)])
        rated = versions.withColumn("weight", weight).select(
            "*", F.max("weight").over(same).alias("most"), F.sum("weight").over(same).alias("all"), F.count("*").over(same).alias("versions"))
        best = rated.where(F.col("weight") >= F.col("most") - TOLERANCE).groupBy("addref").agg(
            F.min(F.struct(*VERSION, "weight", "all", "versions", *[f"n{i}" for i in range(len(sources))])).alias("best")).checkpoint()
        state = best.agg(F.sum(F.shiftright(F.xxhash64("addref", *[f"best.{c}" for c in VERSION]), 20)).alias("picks"),
                         *[F.sum(f"best.n{i}").alias(f"held{i}") for i in range(len(sources))]).first()
        if state.picks == before:
            break
        before, weights = state.picks, [(state[f"held{i}"] or 0) / totals[i] if totals[i] else 0.0 for i in range(len(sources))]
    support = F.coalesce(F.try_divide("best.weight", "best.all"), F.lit(0.0))
    return best.select("addref", *[f"best.{c}" for c in VERSION], "best.versions", support.alias("support"))


def run_best_address_versions(spark: SparkSession, root: str) -> DataFrame:
    """The best version of every address in the two extracts and the master."""
    extract = [A.flatten_slots(wide) for wide in (A.read_extract(spark, root), R.decode_records(R.read_raw(spark, root)))]
    sources = [version_rows(flat, "town", "postcode", map_code("state_id", STATE_CODES, "")) for flat in extract]
    return best_versions([*sources, version_rows(M.parse_master(M.read_master(spark, root)), "city", "zip", F.col("statex"))])

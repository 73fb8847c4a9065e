"""Connected groups of linked nodes, by alternating large and small stars.

Every step links nodes to the smallest one they know of, first the larger neighbours and then
the smaller ones, until each group is a star around its smallest node.  The number of
steps grows with the logarithm of the longest chain.  Each step is written to the shared
folder, so lineage stays short and nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import run_dir


def _written(links: DataFrame) -> DataFrame:
    path = run_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    around = links.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                           F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
    if not larger:
        around = around.where("v < u")
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = around.join(least, "u")
    if larger:
        pairs = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        pairs = joined.select(F.inline(F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                                               F.struct(F.col("u").alias("a"), F.col("m").alias("b")))))
    return pairs.where("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, its group's smallest node, for all nodes of ``links`` (``a``, ``b``)
    but those smallest ones.  Nodes are numbers; repeated links and links of a node to itself
    do no harm."""
    links = _written(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if state == before or not state[0]:
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group"))
        before = state
        links = _written(_star(_star(links, True), False))

"""Merkle manifest of a document table: proves for every document that it is unchanged.

Each document is a leaf.  The leaves of a source stand in order of ids, and every sixteen neighbours
are hashed to the node above them until one is left.  The sources' nodes form a tree in the
same way, and its root stands for the whole table.

A leaf's place is looked up instead of sorted for.  The ids of each source are kept as bitmaps with
a directory of counts, so a place is the number of bits set before an id's own.  Places deal the
nodes into arrays of 4,096 slots, each of which reduces three levels at once.

A received copy of some or all documents is checked with the stored manifest alone: bitmaps give the
place of each, and the hashes beside its way to the root must lead there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import packed, unpacked, written
from ledgerloom.operators.sequence import number_rows

#: Nodes that are hashed together.
RUN = 16

#: Levels that one array of slots reduces, and its size.
LEVELS = 3
BLOCK = RUN**LEVELS

#: Ids that share all but these last bits have a bitmap in common.
BITS = 15

#: Bytes of a bitmap between two counts of its directory.
STRIDE = 512

#: What makes up a document's leaf, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """``index`` has the bitmaps of ids; ``runs`` has each run of leaves with its way to the root."""

    index: DataFrame
    runs: DataFrame


def leaf_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the values, each with its length in bytes; ``-`` stands for NULL."""
    def framed(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _leaves(docs: DataFrame, columns: Sequence[str], id_col: str, source_col: str) -> list[Column]:
    """``part`` (the source; NULL sorts first), ``id`` and ``leaf``."""
    source = docs[f"`{source_col}`"].cast("string")
    return [F.coalesce(F.concat(F.lit(":"), source), F.lit("-")).alias("part"), docs[f"`{id_col}`"].cast("long").alias("id"),
            leaf_hash(columns).alias("leaf")]


def id_index(ids: DataFrame) -> DataFrame:
    """The bitmaps of the ids (``part``, ``id``): ``part``, ``high``, ``bits``, the ``counts`` of bits
    before each stride, and the number of smaller ids of the part as ``before``."""
    bitmaps = ids.groupBy("part", F.shiftright("id", BITS).alias("high")).agg(
        F.bitmap_construct_agg(F.col("id").bitwiseAND(F.lit((1 << BITS) - 1))).alias("bits"))
    strides = F.sequence(F.lit(0), F.lit((1 << BITS) // 8 // STRIDE - 1))
    counts = F.transform(strides, lambda i: F.bitmap_count(F.substring("bits", F.lit(1), i * STRIDE)))
    bitmaps = written(bitmaps.select("part", "high", "bits", counts.alias("counts"), F.bitmap_count("bits").alias("n")), "id-bitmaps")

    def offsets(sizes: DataFrame, digits: int) -> DataFrame:
        """Sizes added up in groups that differ in 16 bits only, then from group to group."""
        sizes = sizes.withColumn("up", F.shiftright("high", 16) if digits > 1 else F.lit(0).cast("long"))
        earlier = Window.partitionBy("part", "up").orderBy("high").rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        if digits == 1:
            return sizes.select("part", "high", "before")
        above = offsets(sizes.groupBy("part", F.col("up").alias("high")).agg(F.sum("n").alias("n")), digits - 1)
        above = above.select("part", F.col("high").alias("up"), F.col("before").alias("above"))
        return sizes.join(above, ["part", "up"]).select("part", "high", (F.col("before") + F.col("above")).alias("before"))

    return written(bitmaps.drop("n").join(offsets(bitmaps.select("part", "high", "n"), 3), ["part", "high"]), "id-index")


def located(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` (with ``part`` and ``id``) with their ``place`` in the part, NULL for an unknown id."""
    bit = F.col("id").bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
    byte, stride = F.shiftright(bit, 3), F.shiftright(bit, 3 + STRIDE.bit_length() - 1)
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7)))
    skipped = F.get("counts", stride) + F.bitmap_count(F.substring("bits", stride * STRIDE + 1, byte - stride * STRIDE))
    place = F.col("before") + skipped + F.bit_count(own.bitwiseAND(mask - 1))
    rows = rows.withColumn("high", F.shiftright("id", BITS)).join(index, ["part", "high"], "left")
    return rows.withColumn("place", F.when(own.bitwiseAND(mask) != 0, place)).drop("high", "bits", "counts", "before")


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _slot_arrays(nodes: DataFrame) -> DataFrame:
    """Nodes (``part``, ``place``, ``hash``, ``total`` nodes of the part) in arrays of slots with the levels
    above them, and the ``node`` that stands for all."""
    def above(level: str) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int"))
        return F.transform(runs, lambda i: F.sha2(_joined(F.slice(level, i * RUN + 1, F.lit(RUN))), 256))

    slots = F.array_sort(F.collect_list(F.struct("place", "hash")))
    blocks = nodes.groupBy("part", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.max("total").alias("total"), slots.alias("slots"))
    blocks = blocks.select("part", "block", "total", F.transform("slots", lambda s: s["hash"]).alias("level0"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", above(f"level{k}"))
    node = reduce(lambda lower, k: F.when(F.col("total") > RUN**k, F.get(f"level{k + 1}", F.lit(0))).otherwise(lower),
                  range(LEVELS), F.get("level0", F.lit(0)))
    return written(blocks.withColumn("node", node).drop(f"level{LEVELS}"), "hash-tree")


def tree(nodes: DataFrame) -> list[DataFrame]:
    """The slot arrays of all nodes, then those of the nodes above them, up to one array a part."""
    rounds = [_slot_arrays(nodes)]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        rounds.append(_slot_arrays(rounds[-1].select(
            "part", F.col("block").alias("place"), F.col("node").alias("hash"), F.ceil(F.col("total") / BLOCK).alias("total"))))
    return rounds


def _step(siblings: Column, own: Column) -> Column:
    """What stands before and after a node in its run."""
    return F.struct(_joined(F.slice(siblings, F.lit(1), own)).alias("before"), _joined(F.slice(siblings, own + 2, F.lit(RUN))).alias("after"))


def _steps(slot: Column, first_level: int) -> Column:
    """The steps of a slot inside its array, from a level on."""
    def at(k: int) -> Column:
        place = F.floor(slot / RUN**k).cast("int")
        run = F.slice(F.col(f"level{k}"), F.floor(place / RUN).cast("int") * RUN + 1, F.lit(RUN))
        return F.when(F.col("total") > RUN**k, _step(run, place % RUN))

    return F.array_compact(F.array(*map(at, range(first_level, LEVELS))))


def runs_with_steps(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each run of the tree's leaves: ``part``, ``run``, ``leaves`` and the ``steps`` from the node above
    it to the root.  ``tops`` has the steps from each part's node on, and what else to carry along."""
    carried = [c for c in tops.columns if c not in ("part", "steps")]
    tops = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds[1:]):
        slots = blocks.join(tops, ["part", "block"]).withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("level0") - 1)))
        tops = slots.select("part", (F.col("block") * BLOCK + F.col("slot")).alias("block"), F.concat(_steps(F.col("slot"), 0), "steps").alias("steps"), *carried)
    runs = rounds[0].join(tops, ["part", "block"]).withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("level0") - 1, F.lit(RUN))))
    return runs.select("part", F.floor((F.col("block") * BLOCK + F.col("slot")) / RUN).alias("run"), F.slice("level0", F.col("slot") + 1, F.lit(RUN)).alias("leaves"),
                       F.concat(_steps(F.col("slot"), 1), "steps").alias("steps"), *carried)


def _way_up(place: Column) -> Column:
    """All steps of one leaf of a run.  A lone leaf has no run to be hashed with."""
    own = F.when((F.size("leaves") > 1) | (F.col("run") > 0), F.array(_step(F.col("leaves"), (place % RUN).cast("int"))))
    return F.coalesce(F.concat(own, F.col("steps")), F.col("steps"))


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id", source_col: str = "source") -> Manifest:
    """The manifest of a table; its parts are written to the shared folder.

    - A NULL in any column but the id is a value of its own; NULL is a source like any other.
    - Rows without an id can't be found again and are not covered.
    - An id is one leaf of its source.  Rows that share it and are not equal count by the smallest of
      their hashes; the others fail the check.
    - An empty table gives a manifest that covers nothing.
    - Other columns are left out; those named may have any name."""
    leaves = docs.select(*_leaves(docs, columns, id_col, source_col)).where("id is not null")
    leaves = written(leaves.groupBy("part", "id").agg(F.min("leaf").alias("hash")), "leaves")
    index = id_index(leaves)
    totals = leaves.groupBy("part").agg(F.count("*").alias("total"))
    sources = tree(located(leaves, index).join(totals, "part").select("part", "place", "hash", "total"))
    subroots = sources[-1].select("part", F.col("node").alias("subroot"))
    subroots = written(number_rows(subroots, ["part"], "place", start=0), "subroots")
    whole = tree(subroots.select(F.lit("").alias("part"), "place", F.col("subroot").alias("hash"), F.lit(subroots.count()).cast("long").alias("total")))
    root = whole[-1].select("part", F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    tops = runs_with_steps(whole, root).withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("leaves") - 1)))
    tops = tops.withColumn("place", F.col("run") * RUN + F.col("slot")).select("place", "root", _way_up(F.col("place")).alias("steps"))
    tops = subroots.join(tops, "place").drop("place")
    return Manifest(index, written(runs_with_steps(sources, tops), "manifest"))


def check_documents(received: DataFrame, manifest: Manifest, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id",
                    source_col: str = "source", keep: Sequence[str] | None = None) -> DataFrame:
    """``received`` with what the manifest says about each row: the ``leaf``, ``subroot`` and ``root`` it
    holds, ``proof_sha256`` of the hashes beside the way up, the ``folded_root`` they give with the row's own
    hash, and whether the row is ``verified``.  ``keep`` names the input columns to return, by default all.

    - A row whose id or source the manifest does not have, or without an id, is not verified; the
      other columns are NULL.
    - Rows that repeat are checked one by one.  An empty table gives an empty result.
    - Input columns keep their names and values; one that is called like an added column gives way."""
    rows = packed(received, keep, **dict(zip(("part", "id", "received"), _leaves(received, columns, id_col, source_col))))
    rows = located(rows, manifest.index).withColumn("run", F.floor(F.col("place") / RUN))
    rows = rows.join(manifest.runs, ["part", "run"], "left").withColumn("way", _way_up(F.col("place")))
    siblings = F.transform("way", lambda s: F.concat(s["before"], s["after"]))
    folded = F.aggregate("way", F.col("received"), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
    rows = rows.select("row", F.get("leaves", (F.col("place") % RUN).cast("int")).alias("leaf"), "subroot", "root",
                       F.sha2(_joined(siblings), 256).alias("proof_sha256"), folded.alias("folded_root"))
    rows = rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    return unpacked(rows, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")

"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of its shingles' hashes.
Documents whose fingerprints differ in few bits are linked, and linked ones form a group.

Candidates come from a grid.  A fingerprint is cut into 32 segments of two bits, and the
numbers of ones in them are its coordinates.  The Manhattan distance of two such points is
never above the number of differing bits, so it bounds the search: if it is at most ``k``,
all but ``k`` of any division of the coordinates into blocks are equal.  Each
choice of blocks makes a grid whose cells hold all near pairs.  Within a cell, points are
compared by Manhattan distance and then bit by bit.

A count of ones is written as sorted bits (00, 01, 11), so the Manhattan distance of two
points is the number of differing bits of their codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.frames import packed, text_or_empty, unpacked, written
from ledgerloom.operators.components import connected_groups
from ledgerloom.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4

_STRETCH = 100_000
_LOW_BITS = 0x5555555555555555


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text as a signed number.

    Words are lower-cased (A to Z), shingles joined by one space and hashed by XXH64 with seed
    42, repeats included.  A shorter text is one shingle; one without words has zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, hashed = [0, *ends[: max(len(words) - shingle, 0)]], xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _STRETCH):
        bits = np.unpackbits(hashes[at : at + _STRETCH].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(df: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``bits``, the fingerprint of the non-null ``text``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([simhash(t, shingle) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, bits], [*batch.schema.names, "bits"])

    return df.mapInArrow(compute, StructType([*df.schema.fields]).add("bits", "long"))


def ones_code(bits: Column) -> Column:
    """The grid point of a fingerprint: per two bits their number of ones, as sorted bits."""
    low, high = bits.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(points: int, max_bits: int) -> list[int]:
    """The coordinates that each grid fixes, as bit masks of the code.

    More points take more blocks and so more fixed coordinates: a coordinate tells about 1.4
    bits, and a cell should hold few points that are there by chance."""
    blocks = max_bits + 2
    while blocks < max_bits + 6 and points * 2 ** (-1.4 * 32 * (blocks - max_bits) / blocks) > 20:
        blocks += 1
    edges = [2 * round(32 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints with ``max_bits`` or fewer differing
    bits.  ``points`` has distinct ``bits`` and their number of documents ``n``.

    Large groups are not paired one by one.  First each point is linked to the most frequent
    one of its cell, if near; then only near pairs that are not connected yet are linked."""
    masks = grid_masks(points.count(), max_bits)
    points = points.withColumn("code", ones_code(F.col("bits")))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("code").bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)])

    def near(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= max_bits

    spread = points.select("bits", "code", "n", F.inline(cells))
    centres = spread.groupBy("grid", "cell").agg(F.max(F.struct("n", "bits")).alias("centre"), F.count("*").alias("size"))
    centres = centres.where("size > 1").select("grid", "cell", F.col("centre.bits").alias("b"))
    first = spread.join(centres, ["grid", "cell"]).where((F.col("bits") != F.col("b")) & near(F.col("bits"), F.col("b")))
    first = written(first.select(F.col("bits").alias("a"), "b").distinct(), "near-centres")
    known = connected_groups(first)
    points = written(points.join(known, points["bits"] == known["node"], "left").select(
        "bits", "code", F.coalesce("group", "bits").alias("group")), "near-points")
    spread = points.select("bits", "code", "group", F.inline(cells))
    a, b = spread.alias("a"), spread.alias("b")
    apart = F.col("a.code").bitwiseXOR(F.col("b.code"))
    # A pair meets in every grid whose coordinates agree; the first of them reports it.
    reports = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    rest = a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.group") < F.col("b.group")) & near(F.col("a.code"), F.col("b.code"))
                  & near(F.col("a.bits"), F.col("b.bits")) & (F.col("a.grid") == reports))
    return first.unionByName(rest.select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")))


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                          text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id of
    the group) and ``first_of_group``, which holds for exactly one row of each group.  ``keep``
    names the input columns to return, by default all.

    - A NULL text counts as empty.  Texts without words share the fingerprint zero,
      which is linked like any other.
    - Rows without an id join groups but never name one: a group of only such
      rows has a NULL ``component_id``.
    - Repeated rows are in one group; one of them is its first.
    - An empty table gives an empty result.
    - Input columns keep their names and values; one that is called like an
      added column gives way to it."""
    rows = packed(docs, keep, id=id_col, text=text_or_empty(text_col))
    rows = written(with_simhash(rows, shingle).drop("text").withColumn("row_no", F.monotonically_increasing_id()), "simhash-rows")
    first = F.struct(F.col("id").isNull().alias("none"), "id", "row_no")
    points = written(rows.groupBy("bits").agg(F.min(first).alias("first"), F.count("*").alias("n")), "simhash-points")
    groups = connected_groups(near_links(points.select("bits", "n"), max_bits))
    points = points.join(groups, points["bits"] == groups["node"], "left").select("bits", "first", F.coalesce("group", "bits").alias("group"))
    firsts = points.groupBy("group").agg(F.min("first").alias("group_first"))
    named = points.join(firsts, "group").select(F.col("bits").alias("_bits"), "group_first")
    out = rows.join(named, F.col("bits") == F.col("_bits"), "left").select(
        "row", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("group_first.id").alias("component_id"),
        (F.col("group_first.row_no") == F.col("row_no")).alias("first_of_group"))
    return unpacked(out, "fingerprint", "component_id", "first_of_group")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return group_near_duplicates(read_table(spark, root, "documents"), keep=["doc_id"])

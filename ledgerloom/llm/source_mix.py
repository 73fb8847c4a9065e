"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A source that has fewer words than its
target repeats documents, one that has more gives only a part of them:

1. ``target / size`` is the number of copies to expect of each document of a source.
   Its whole part is certain: every document is taken that often.
2. The rest is the probability of one more copy.  Documents are ranked by the odds of a
   random number over their inclusion odds (Pareto order sampling), and taken in that
   order up to the words still missing.
3. One closing document, the one nearest in size to what is left, ends the selection.

The random number depends on the document's id and the seed only, so reruns agree.
Selection works with sums per source and rank interval: no source is ever sorted in
one task.  Every expression is built in; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import packed, text_or_empty, unpacked, words_of, written
from ledgerloom.operators.sequence import number_rows
from ledgerloom.sources.tables import read_table

#: Weights of the sources in code point order, repeating; a NULL source comes last.
WEIGHTS = (1.0, 2.0, 3.0)

#: No source, and no document, is taken more often than this.
MAX_COPIES = 3

#: Rank intervals with a sum of their own.  Only one of them is ordered row by row.
RANK_INTERVALS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per ``source``: ``source_size``, the sum of ``size``, and its ``target``.

    Targets share all words by weight.  One that is above ``max_copies`` times its source
    stops there; the others share the excess by weight, until none is above."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.col("place") % len(weights)).cast("int")
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], "place", start=0)
    ranked = written(ranked.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), place).alias("weight")), "sources")
    limit = F.col("source_size") * F.lit(float(max_copies))
    level, full = 0.0, -1
    while True:
        # Sources above their limit at this level of words per weight stay at the limit.
        above = limit < F.lit(level) * F.col("weight")
        row = ranked.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"), F.count_if(above).alias("full"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["all"] - row["fixed"]) / row["open"]
    return ranked.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` (how often the
    mix takes the document) and ``taken`` (its words in the mix).  ``keep`` names the input
    columns to return, by default all.

    - A NULL text has no words.  A document without words is taken as often as is certain.
    - Documents without a source form a source of their own.
    - Rows that share an id are ranked alike, then in the order of the input.
    - An empty table gives an empty result.
    - Input columns keep their names and values; one that is called like an
      added column gives way to it."""
    rows = packed(docs, keep, id=id_col, source=source_col, size=F.size(words_of(text_or_empty(text_col))).cast("long"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("id").cast("string"), F.lit(seed)), 11).cast("double") + 0.5) / 2.0**53
    rows = written(rows.select("row", "source", "size", draw.alias("draw"), F.monotonically_increasing_id().alias("n")), "mix-rows")
    targets = source_targets(rows, weights, max_copies)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(F.lit(0.0))
    # A target that is a whole multiple of its size but for rounding has no part left to draw.
    whole = F.floor(expected + 1e-9)
    plan = targets.select("*", whole.alias("whole"), F.greatest(expected - whole, F.lit(0.0)).alias("chance"),
                          (F.col("target") - whole * F.col("source_size")).alias("missing"))
    plan = written(plan, "mix-targets")

    def with_plan(df: DataFrame, other: DataFrame) -> DataFrame:
        """A left join on the source in which a NULL source meets its own row."""
        other = other.withColumnRenamed("source", "_source")
        return df.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    odds = (F.col("draw") / (1 - F.col("draw"))) * (1 - F.col("chance")) / F.greatest("chance", F.lit(1e-300))
    drawn = with_plan(rows.drop("row"), plan).where("chance > 0").withColumn("rank", odds)
    drawn = drawn.withColumn("interval", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_INTERVALS))
    so_far = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, 0)
    sums = drawn.groupBy("source", "interval").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    sums = sums.withColumn("until", F.sum("words").over(so_far))
    # The interval in which the missing words are reached, and what is missing when it starts.
    last = sums.where("until > missing").groupBy("source").agg(
        F.min(F.struct("interval", (F.col("missing") - F.col("until") + F.col("words")).alias("left"))).alias("last"))
    last = last.select("source", F.col("last.interval").alias("last_interval"), F.col("last.left").alias("left"))
    last = written(last, "mix-intervals")
    inside = with_plan(drawn, last).where(F.col("interval") == F.col("last_interval"))
    by_rank = Window.partitionBy("source").orderBy("rank", "n").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("until", F.sum("size").over(by_rank)).where(F.col("until") <= F.col("left"))
    reached = inside.groupBy("source").agg(F.max(F.struct("rank", "n")).alias("end"), F.max("until").alias("got"))
    cut = written(with_plan(last, reached).select(
        "source", "last_interval", "end", (F.col("left") - F.coalesce("got", F.lit(0))).alias("rest")), "mix-cuts")

    def chosen() -> Column:
        by_end = F.coalesce(F.struct("rank", "n") <= F.col("end"), F.lit(False))
        return F.col("last_interval").isNull() | (F.col("interval") < F.col("last_interval")) | (
            (F.col("interval") == F.col("last_interval")) & by_end)

    # The closing document: the nearest in size to the rest, if that is nearer than none.
    gap = F.abs(F.col("size") - F.col("rest"))
    closing = with_plan(drawn, cut).where(~chosen() & (gap < F.col("rest"))).groupBy("source").agg(
        F.min(F.struct(gap.alias("gap"), "rank", "n")).alias("closing"))
    plan = written(with_plan(with_plan(plan, cut), closing.select("source", F.col("closing.n").alias("closing"))), "mix-plan")

    out = with_plan(rows, plan).withColumn("rank", odds)
    out = out.withColumn("interval", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_INTERVALS))
    extra = (F.col("chance") > 0) & (chosen() | F.coalesce(F.col("n") == F.col("closing"), F.lit(False)))
    out = out.withColumn("copies", (F.col("whole") + F.when(extra, F.lit(1)).otherwise(F.lit(0))).cast("int"))
    out = out.withColumn("taken", F.col("size") * F.col("copies"))
    return unpacked(out, "size", "source_size", "target", "copies", "taken")


def repeated_by_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say: the mix itself."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("_copy")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes every document."""
    return mix_sources(read_table(spark, root, "documents"), keep=["doc_id"])

"""Branch directory listing: three aligned text lines per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import blank_if_null, pad_left, pad_right, spaces
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.text_files import write_lines

ADDRESS_INDENT = 45


def listing_lines(branches: DataFrame) -> DataFrame:
    """(brnbr, line_no, line); every value NULL-safe, nothing cut."""
    gap = spaces(2)
    line1 = F.concat(
        pad_left(blank_if_null("brnbr"), 7), gap,
        pad_right(blank_if_null("brabbrv"), 3), gap,
        pad_right(blank_if_null("brname"), 20), gap,
        pad_right(blank_if_null("addr1"), 35), gap,
        pad_right(blank_if_null("phone"), 11), gap,
        pad_left(blank_if_null("brstcode"), 3),
    )
    line2 = F.concat(spaces(ADDRESS_INDENT), pad_right(blank_if_null("addr2"), 35))
    line3 = F.concat(spaces(ADDRESS_INDENT), pad_right(blank_if_null("addr3"), 35))
    rows = F.array(
        *[F.struct(F.lit(i).alias("line_no"), c.alias("line")) for i, c in enumerate([line1, line2, line3], 1)]
    )
    return branches.select(F.col("brnbr").cast("bigint"), F.inline(rows))


def run_branch_listing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the listing as one text file (the directory has a fixed, small
    size) and return its lines."""
    out = out or run_dir(spark, "branch_listing")
    lines = listing_lines(read_table(spark, root, "branches"))
    write_lines(lines, out, ["brnbr", "line_no"], single_file=True)
    return lines


def listing_report(branches: DataFrame, title: str = "BRANCH LISTING", per_page: int = 11) -> DataFrame:
    """The listing in pages of ``per_page`` branches: (page, pos, line), each page headed by the
    title and its number.  An empty directory has one page with its header."""
    # The directory has a fixed, small number of branches.
    ranked = branches.withColumn("_rank", F.row_number().over(Window.orderBy("brnbr")) - 1)
    ranks = ranked.select("brnbr", "_rank")
    lines = listing_lines(branches).join(ranks, "brnbr").select(
        (F.floor(F.col("_rank") / per_page) + 1).alias("page"),
        (3 * (F.col("_rank") % per_page) + F.col("line_no") + 1).cast("bigint").alias("pos"), "line")
    last = F.greatest(F.ceil(F.count("*") / per_page), F.lit(1))
    pages = branches.agg(last.alias("last")).select(F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("page"))
    headers = pages.select("page", F.lit(1).cast("bigint").alias("pos"),
                           F.concat(F.lit(title + " " * 5 + "PAGE : "), F.col("page").cast("string")).alias("line"))
    return headers.unionByName(lines)


def run_branch_listing_report(spark: SparkSession, root: str, title: str = "BRANCH LISTING", per_page: int = 11,
                              out: str | None = None) -> DataFrame:
    """Write the paged listing as one text file and return its lines."""
    out = out or run_dir(spark, "branch_listing_report")
    lines = listing_report(read_table(spark, root, "branches"), title, per_page)
    write_lines(lines, out, ["page", "pos"], single_file=True)
    return lines

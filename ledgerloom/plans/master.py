"""The daily customer address file (positional lines) and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import STATE_CODES, map_code
from ledgerloom.functions.layout import Field, Layout
from ledgerloom.operators.dedupe import keep_first
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.sources.text_files import line_numbers, read_lines

# Positions (1-based) and widths of the address file's fields.
MASTER_LAYOUT = Layout(
    (
        Field("custno", 1, 11),
        Field("addref", 13, 11),
        Field("street", 229, 15),
        Field("city", 244, 25),
        Field("statex", 269, 3),
        Field("stateid", 272, 2),
        Field("zip", 274, 5),
        Field("zip2", 279, 4),
        Field("country", 283, 10),
    )
)

# A complete address line reaches the end of the country field.
MASTER_LINE_LENGTH = 292

VERSION_COLUMNS = ["addref", "city", "statex", "stateid", "zip", "zip2", "country"]


def read_master(spark: SparkSession, root: str) -> DataFrame:
    """The daily address file table: (line_no, line)."""
    return read_table(spark, root, "address_master", columns=["line_no", "line"])


def master_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The daily address file as it arrives (a text file or folder of them):
    (line_no, line), numbered from 1 in file order without a global sort."""
    return line_numbers(read_lines(spark, path, "\n"), "line_no", start=1).select("line_no", "line")


def parse_master(lines: DataFrame) -> DataFrame:
    """One row per line, empty lines included, with the fields by position."""
    return lines.select("line_no", *MASTER_LAYOUT.parse("line"))


def first_per_addref(parsed: DataFrame) -> DataFrame:
    """The first line (smallest line_no) of each address reference; '' is one value."""
    cols = ["addref", "line_no", "custno", "city", "statex", "stateid", "zip", "zip2", "country"]
    return keep_first(parsed.select(*cols), ["addref"], ["line_no"])


def distinct_versions(parsed: DataFrame) -> DataFrame:
    """Each distinct version of an address, ignoring customer and line number."""
    return parsed.select(*VERSION_COLUMNS).distinct()


def quality_profile(lines: DataFrame) -> DataFrame:
    """Counts that tell whether the address file is fit for matching.

    Lines are first counted per address reference (map-side combined), then
    the per-reference counts are summed, so the whole profile is one shuffle."""
    parsed = lines.select(
        F.coalesce(F.col("line"), F.lit("")).alias("line"), *MASTER_LAYOUT.parse("line")
    )
    empty = F.trim(F.col("line")) == F.lit("")
    per_key = parsed.groupBy("addref").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(empty, 1)).alias("empty"),
        F.count(F.when(F.length("line") < MASTER_LINE_LENGTH, 1)).alias("short"),
        F.count(F.when(~empty & (F.col("statex") == ""), 1)).alias("no_statex"),
        F.count(F.when(~empty & (F.col("country") == ""), 1)).alias("no_country"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("empty"), F.lit(0)).alias("empty_lines"),
        F.coalesce(F.sum("short"), F.lit(0)).alias("short_lines"),
        F.count(F.when((F.col("addref") != "") & (F.col("n") > 1), 1)).alias("duplicate_keys"),
        F.coalesce(F.sum("no_statex"), F.lit(0)).alias("blank_statex"),
        F.coalesce(F.sum("no_country"), F.lit(0)).alias("blank_country"),
    )


def state_mismatches(parsed: DataFrame) -> DataFrame:
    """Lines whose 3-letter state code disagrees with their state id.

    The keyed comparison matches on the code, so such a line makes every
    extract address of its reference look changed.  Ids outside the code table
    (excluded or unknown) are not checked."""
    expected = map_code("stateid", STATE_CODES)
    return parsed.where(expected.isNotNull() & (F.col("statex") != expected)).select(
        "line_no", "addref", "stateid", "statex", expected.alias("expected_statex")
    )


def run_master_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Master lines whose state code disagrees with their state id."""
    return state_mismatches(parse_master(read_master(spark, root)))


def run_parse_address_master(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the daily address file into named fields and write them as Parquet."""
    out = out or run_dir(spark, "parsed_master")
    write_table(parse_master(read_master(spark, root)), out)
    return spark.read.parquet(out)


def run_master_first_per_addref(spark: SparkSession, root: str) -> DataFrame:
    """The first master line of every reference."""
    return first_per_addref(parse_master(read_master(spark, root)))


def run_distinct_master_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of every master address."""
    return distinct_versions(parse_master(read_master(spark, root)))


def run_master_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Empty, short and duplicated lines and blank fields of the address file."""
    return quality_profile(read_master(spark, root))

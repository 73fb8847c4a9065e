"""Monthly exception report for resigned staff.

Three feeds are merged into one labelled, de-duplicated and ordered table:
staff not found as customers, staff whose HR name differs from their
customer name, and customers whose staff tag could not be removed.  The
report prints the table in remark groups with page headers, a count after
each group and a fixed line budget per page.

Pagination has a closed form because a record's height (one line, or two
for a name discrepancy) depends only on its group.  Each record's page comes
from its rank in the group and the group's page offset, so no task ever has
to walk the report line by line.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerloom.functions.codes import STATE_CODES, map_code
from ledgerloom.functions.dates import date_lit, format_date
from ledgerloom.functions.text import blank_if_null, pad_right, spaces
from ledgerloom.operators.paging import place_on_pages
from ledgerloom.operators.reshape import align_schema, union_feeds
from ledgerloom.operators.sequence import number_rows
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_snapshot, read_table
from ledgerloom.sources.text_files import write_lines

EXCEPTION_COLUMNS = [
    "remarks", "orgid", "staffid", "alias", "hrname", "custno",
    "custname", "aliaskey", "primsec", "acctcode", "acctnoc",
]
EXCEPTION_SCHEMA = StructType([StructField(c, StringType()) for c in EXCEPTION_COLUMNS])

NOT_FOUND_SCHEMA = StructType(
    [StructField("snap_date", DateType())]
    + [StructField(c, StringType()) for c in ["remarks", "orgid", "staffid", "alias", "hrname", "custno"]]
)
MATCHED_SCHEMA = StructType(
    [StructField("snap_date", DateType())]
    + [StructField(c, StringType()) for c in
       ["staffid", "alias", "hrname", "custno", "custname", "aliaskey", "primsec", "acctcode", "acctnoc"]]
)
TAGS_SCHEMA = StructType([StructField("custno", StringType())])

# Remarks of the two derived feeds, each padded to 25 characters.
REMARK_NAME_DISCREPANCY = "004 NAME DISCREPANCY     "
REMARK_TAG_NOT_REMOVED = "005 FAILED TO REMOVE TAG "

# Report order: the four printed keys, then the remaining columns so that
# the order is total and the numbering repeatable.
SORT_KEYS = [
    "remarks", "staffid", "alias", "acctnoc", "custno",
    "orgid", "hrname", "custname", "aliaskey", "primsec", "acctcode",
]

# Page geometry: a header takes the counter to 9 and a page is full at 40.
HEADER_LINES = 6
FIRST_BODY_LINE = HEADER_LINES + 1
LINE_BUDGET = 40 - 9

# Detail columns of the report and their minimum widths.
DETAIL_WIDTHS = [
    ("staffid", 10), ("alias", 16), ("hrname", 41), ("remarks", 26),
    ("custno", 12), ("acctcode", 9), ("acctnoc", 20),
]
CONTINUATION_INDENT = 27
CONTINUATION_WIDTH = 40
WRAP_INDENT = 26

# The banner printed on an empty report, 44 columns in.
BANNER = [
    "*" * 34,
    "*" + " " * 32 + "*",
    "*" + " " * 7 + "NO RECORDS TODAY" + " " * 9 + "*",
    "*" + " " * 32 + "*",
    "*" * 34,
]
BANNER_INDENT = 44


@dataclass(frozen=True)
class ReportSpec:
    """Header texts of the report; the layout of the header is fixed."""

    report_id: str = "HRD RESIGN"
    organisation: str = ""
    program_id: str = ""
    branch: str = "0000000"
    title: str = "EXCEPTION REPORT FOR RESIGNED STAFF(MONTHLY)"


# ---------------------------------------------------------------- feeds


def sort_order() -> list[Column]:
    """The report order, NULLs last in every key."""
    return [F.col(c).asc_nulls_last() for c in SORT_KEYS]


def not_found_rows(not_found: DataFrame) -> DataFrame:
    """Not-found feed rows in the exception schema."""
    return align_schema(not_found, EXCEPTION_SCHEMA)


def name_discrepancies(matched: DataFrame) -> DataFrame:
    """Matched rows whose HR and customer names are both present and differ
    (exactly: case and trailing spaces count)."""
    differs = matched.where(F.col("hrname") != F.col("custname"))
    return align_schema(differs, EXCEPTION_SCHEMA, {"remarks": F.lit(REMARK_NAME_DISCREPANCY)})


def tag_rows(tags: DataFrame) -> DataFrame:
    """Failed-tag rows in the exception schema, labelled."""
    return align_schema(
        tags.select("custno"), EXCEPTION_SCHEMA, {"remarks": F.lit(REMARK_TAG_NOT_REMOVED)}
    )


def consolidate(not_found: DataFrame, matched: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct rows of the three feeds (NULL equal to NULL), unordered."""
    feeds = [not_found_rows(not_found), name_discrepancies(matched), tag_rows(tags)]
    return union_feeds(feeds, EXCEPTION_SCHEMA).distinct()


def number_exceptions(rows: DataFrame) -> DataFrame:
    """Rows with ``seq``, their 1-based position in report order."""
    return number_rows(rows, sort_order(), "seq").select("seq", *EXCEPTION_COLUMNS)


def latest_snapshot(spark: SparkSession, root: str) -> dt.date | None:
    """The most recent monthly snapshot present in either partitioned feed."""
    a = read_table(spark, root, "resign_notfound", columns=["snap_date"])
    b = read_table(spark, root, "resign_matched", columns=["snap_date"])
    return a.unionByName(b).agg(F.max("snap_date")).first()[0]


def read_feeds(spark: SparkSession, root: str, snap: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The two snapshot feeds filtered at the scan, and the tag feed."""
    not_found = read_snapshot(spark, root, "resign_notfound", snap)
    matched = read_snapshot(spark, root, "resign_matched", snap)
    tags = read_table(spark, root, "tag_errors", columns=["custno"])
    return not_found, matched, tags


# ---------------------------------------------------------------- pagination


def record_height(remarks: Column) -> Column:
    """Lines a record takes on the report: 2 for a name discrepancy, else 1."""
    return F.when(F.trim(remarks) == F.lit(REMARK_NAME_DISCREPANCY.strip()), F.lit(2)).otherwise(F.lit(1))


def per_page(height: Column) -> Column:
    """Records that fit on a page: the budget divided by the height, rounded up,
    because the page-full test runs after a record is printed."""
    return ((F.lit(LINE_BUDGET) + height - F.lit(1)) / height).cast("int")


def group_pages(counts: DataFrame) -> DataFrame:
    """Per remark group (given ``remarks``, ``records`` and ``first_seq``): height,
    per-page capacity, pages used, page offset and the page of its total.

    Groups are contiguous in seq order, so ordering by their first seq is the
    report order (NULL remarks last) without comparing remarks again.  The
    window runs over one row per group."""
    h = record_height(F.col("remarks"))
    g = counts.select(
        "remarks", "records", "first_seq",
        h.alias("height"),
        per_page(h).alias("per_page"),
    ).withColumn("group_pages", (F.col("records") / F.col("per_page")).cast("bigint") + F.lit(1))
    before = Window.orderBy("first_seq").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("first_seq").rowsBetween(1, Window.unboundedFollowing)
    return g.select(
        "*",
        F.coalesce(F.sum("group_pages").over(before), F.lit(0)).cast("bigint").alias("offset"),
        (F.count(F.lit(1)).over(after) == 0).alias("is_last"),
    ).withColumn("total_page", F.col("offset") + F.col("group_pages"))


def group_counts(numbered: DataFrame) -> DataFrame:
    """Records and first seq per remark group."""
    return numbered.groupBy("remarks").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq")
    )


def place_records(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """Each record with its group's geometry, rank in the group and page."""
    g = broadcast_if_small(groups.withColumnRenamed("remarks", "g_remarks"))
    joined = numbered.join(g, numbered["remarks"].eqNullSafe(g["g_remarks"]))
    rank = F.col("seq") - F.col("first_seq") + F.lit(1)
    return joined.select(
        "*",
        rank.alias("rank"),
        (F.col("offset") + ((rank - F.lit(1)) / F.col("per_page")).cast("bigint") + F.lit(1)).alias("page"),
    )


def pages_table(numbered: DataFrame) -> DataFrame:
    """Rank, height and page of every numbered exception."""
    placed = place_records(numbered, group_pages(group_counts(numbered)))
    return placed.select(
        "seq", "remarks", F.col("rank").cast("bigint"), F.col("height").cast("int"), F.col("page").cast("bigint")
    )


def totals_table(numbered: DataFrame) -> DataFrame:
    """Records, pages and total page of every remark group."""
    g = group_pages(group_counts(numbered))
    return g.select(
        "remarks",
        F.col("records").cast("bigint"),
        F.col("group_pages").cast("bigint"),
        F.col("total_page").cast("bigint"),
    )


# ---------------------------------------------------------------- report lines


def _detail_line(hrname: Column | str = "hrname") -> Column:
    return F.concat(*[pad_right(blank_if_null(hrname if c == "hrname" else c), w) for c, w in DETAIL_WIDTHS])


def _continuation_line(custname: Column | str = "custname") -> Column:
    return F.concat(spaces(CONTINUATION_INDENT), pad_right(blank_if_null(custname), CONTINUATION_WIDTH))


def body_lines(numbered: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Every line except page headers: (page, pos, kind, line).  ``groups`` is
    the result of :func:`group_pages` when the caller already has it."""
    if groups is None:
        groups = group_pages(group_counts(numbered))
    placed = place_records(numbered, groups)
    pos = F.lit(FIRST_BODY_LINE) + ((F.col("rank") - F.lit(1)) % F.col("per_page")) * F.col("height")
    lines = F.array_compact(
        F.array(
            F.struct(pos.alias("pos"), F.lit("detail").alias("kind"), _detail_line().alias("line")),
            F.when(
                F.col("height") == 2,
                F.struct(
                    (pos + 1).alias("pos"), F.lit("continuation").alias("kind"), _continuation_line().alias("line")
                ),
            ),
        )
    )
    records = placed.select("page", F.inline(lines))

    start = F.lit(FIRST_BODY_LINE) + (F.col("records") % F.col("per_page")) * F.col("height")
    return records.unionByName(_total_lines(groups, start)).unionByName(_banner_lines(numbered)).select(
        F.col("page").cast("bigint"), F.col("pos").cast("bigint"), "kind", "line")


def _total_lines(groups: DataFrame, start: Column) -> DataFrame:
    """The count after each group, from the line ``start`` of its ``total_page``."""
    total_text = F.concat(F.lit("TOTAL RECORDS = "), F.col("records").cast("string"))
    total_parts = F.array_compact(
        F.array(
            F.struct(start.alias("pos"), F.lit("blank").alias("kind"), F.lit("").alias("line")),
            F.struct((start + 1).alias("pos"), F.lit("total").alias("kind"), total_text.alias("line")),
            F.when(
                ~F.col("is_last"),
                F.struct((start + 2).alias("pos"), F.lit("blank").alias("kind"), F.lit("").alias("line")),
            ),
        )
    )
    return groups.select(F.col("total_page").alias("page"), F.inline(total_parts))


def _banner_lines(numbered: DataFrame) -> DataFrame:
    """The no-records banner if there are none."""
    empty = numbered.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
    banner_rows = F.array(
        *[
            F.struct(F.lit(FIRST_BODY_LINE + i).alias("pos"), F.lit(" " * BANNER_INDENT + text).alias("line"))
            for i, text in enumerate(BANNER)
        ]
    )
    return empty.select(F.lit(1).alias("page"), F.inline(banner_rows)).select(
        "page", "pos", F.lit("banner").alias("kind"), "line"
    )


def _name_pieces(name: str) -> Column:
    """A name cut to the width of its column; a missing one is one empty piece."""
    text = blank_if_null(name)
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / CONTINUATION_WIDTH).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * CONTINUATION_WIDTH + 1, F.lit(CONTINUATION_WIDTH)))


def wrapped_lines(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of :func:`body_lines` with long names wrapped, and the groups with the page of each total.

    Wrapped records differ in height, so their pages follow from all records before them
    (see ``operators.paging``)."""
    def line(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("line"))

    hr = _name_pieces("hrname")
    more = F.transform(F.slice(hr, F.lit(2), F.size(hr)), lambda piece: line("wrap", F.concat(spaces(WRAP_INDENT), piece)))
    customer = F.when(record_height(F.col("remarks")) == 2, F.transform(
        _name_pieces("custname"), lambda piece: line("continuation", _continuation_line(piece))))
    lines = F.concat(F.array(line("detail", _detail_line(F.get(hr, F.lit(0))))), more, F.coalesce(customer, F.slice(more, 1, 0)))

    counts = group_counts(numbered).checkpoint()
    g = broadcast_if_small(counts.withColumnRenamed("remarks", "g_remarks"))
    records = numbered.join(g, numbered["remarks"].eqNullSafe(g["g_remarks"])).select(
        F.col("first_seq").alias("group"), (F.col("seq") - F.col("first_seq")).alias("rank"), lines.alias("record"))
    placed, ends = place_on_pages(records.withColumn("height", F.size("record")), LINE_BUDGET)

    # One row per remark group.
    before = Window.orderBy("first_seq").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("first_seq").rowsBetween(1, Window.unboundedFollowing)
    groups = counts.join(ends, F.col("first_seq") == F.col("group")).select(
        "group", "records", "used", F.coalesce(F.sum(F.col("pages") + 1).over(before), F.lit(0)).alias("offset"),
        (F.count(F.lit(1)).over(after) == 0).alias("is_last"), "pages")
    groups = groups.withColumn("total_page", F.col("offset") + F.col("pages") + 1).drop("pages").checkpoint()
    placed = placed.join(broadcast_if_small(groups.select("group", "offset")), "group").select(
        (F.col("offset") + F.col("pages") + 1).alias("page"), "used", F.posexplode("record").alias("place", "text"))
    body = placed.select("page", (F.lit(FIRST_BODY_LINE) + F.col("used") + F.col("place")).alias("pos"), "text.kind", "text.line")
    body = body.unionByName(_total_lines(groups, F.lit(FIRST_BODY_LINE) + F.col("used"))).unionByName(_banner_lines(numbered))
    return body.select(F.col("page").cast("bigint"), F.col("pos").cast("bigint"), "kind", "line"), groups


def report_pages(groups: DataFrame) -> DataFrame:
    """The pages of the report, 1 to the last total's page (1 for an empty report).

    Only that number reaches the driver; the rows come from a distributed range."""
    last_page = groups.agg(F.max("total_page")).first()[0] or 1
    return groups.sparkSession.range(1, last_page + 1).select(F.col("id").alias("page"))


def header_lines(pages: DataFrame, report_date: dt.date | None, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """The six header lines of every page in ``pages`` (a ``page`` column)."""
    date_text = blank_if_null(format_date(date_lit(report_date)))
    captions = "".join(name.ljust(w) for name, w in zip(
        ["STAFFID", "ALIAS", "HR NAME / CUSTOMER NAME", "REMARKS", "CUSTNO", "ACCTCODE", "ACCTNOC"],
        [w for _, w in DETAIL_WIDTHS],
    ))
    rules = "".join(("=" * n).ljust(w) for n, (_, w) in zip([9, 15, 40, 25, 11, 8, 20], DETAIL_WIDTHS))
    texts = [
        F.concat(
            F.lit(f"REPORT ID   : {spec.report_id}{' ' * 25}{spec.organisation}{' ' * 5}PAGE : "),
            F.col("page").cast("string"),
        ),
        F.concat(F.lit(f"PROGRAM ID  : {spec.program_id}{' ' * 65}REPORT DATE : "), date_text),
        F.lit(f"BRANCH      : {spec.branch}{' ' * 25}{spec.title}"),
        F.lit(" " * 46 + "=" * 44),
        F.lit(captions),
        F.lit(rules),
    ]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("pos"), t.alias("line")) for i, t in enumerate(texts)])
    return pages.select("page", F.inline(rows)).select(
        F.col("page").cast("bigint"), F.col("pos").cast("bigint"), F.lit("header").alias("kind"), "line"
    )


def report_lines(numbered: DataFrame, report_date: dt.date | None, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """The whole report: headers for every page plus the body."""
    # One row per remark group, fixed once so headers and body share it.
    groups = group_pages(group_counts(numbered)).checkpoint(eager=True)
    return header_lines(report_pages(groups), report_date, spec).unionByName(body_lines(numbered, groups))


# ---------------------------------------------------------------- all snapshots


def totals_all_snapshots(not_found: DataFrame, matched: DataFrame, tags: DataFrame) -> DataFrame:
    """Group totals for every snapshot at once, without copying the tag feed
    into each snapshot.

    The tag rows belong to every snapshot.  Per snapshot s the consolidated
    rows are the distinct snapshot rows D(s) plus the distinct tag rows T, less
    those already in D(s).  So the tag group of s counts |T| - |D(s) & T| on
    top of D(s)'s own rows with that remark, and only the overlap needs a join.
    """
    snap_schema = StructType([StructField("snap_date", DateType())] + EXCEPTION_SCHEMA.fields)
    d = (
        align_schema(not_found, snap_schema)
        .unionByName(
            align_schema(
                matched.where(F.col("hrname") != F.col("custname")),
                snap_schema,
                {"remarks": F.lit(REMARK_NAME_DISCREPANCY)},
            )
        )
        .distinct()
    )
    t = tag_rows(tags).distinct()
    snaps = not_found.select("snap_date").unionByName(matched.select("snap_date")).distinct()

    d_counts = d.groupBy("snap_date", "remarks").agg(F.count(F.lit(1)).alias("n"))
    tag_total = t.count()
    overlap = (
        d.where(F.col("remarks") == F.lit(REMARK_TAG_NOT_REMOVED))
        .join(t, [d[c].eqNullSafe(t[c]) for c in EXCEPTION_COLUMNS], "left_semi")
        .groupBy("snap_date")
        .agg(F.count(F.lit(1)).alias("dup"))
    )
    tag_counts = snaps.join(overlap, "snap_date", "left").select(
        "snap_date",
        F.lit(REMARK_TAG_NOT_REMOVED).alias("remarks"),
        (F.lit(tag_total) - F.coalesce(F.col("dup"), F.lit(0))).alias("n"),
    )
    counts = (
        d_counts.unionByName(tag_counts)
        .groupBy("snap_date", "remarks")
        .agg(F.sum("n").alias("records"))
        .where(F.col("records") > 0)
    )
    h = record_height(F.col("remarks"))
    g = counts.select(
        "snap_date", "remarks", "records",
        ((F.col("records") / per_page(h)).cast("bigint") + F.lit(1)).alias("group_pages"),
    )
    # One row per snapshot and remark group.
    w = Window.partitionBy("snap_date").orderBy(F.col("remarks").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.select(
        "snap_date", "remarks",
        F.col("records").cast("bigint"),
        F.col("group_pages").cast("bigint"),
        F.sum("group_pages").over(w).cast("bigint").alias("total_page"),
    )


def feed_counts(df: DataFrame, feed: str) -> DataFrame:
    """Rows and distinct rows per snapshot of one feed."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("snap_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    ).select(F.lit(feed).alias("feed"), "snap_date", "rows", "distinct_rows")


# ---------------------------------------------------------------- jobs


def _snap(spark: SparkSession, root: str, snap: dt.date | None) -> dt.date | None:
    return snap if snap is not None else latest_snapshot(spark, root)


def run_name_discrepancies(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Matched staff whose HR name differs from their customer name, in one snapshot."""
    snap = _snap(spark, root, snap)
    rows = name_discrepancies(read_snapshot(spark, root, "resign_matched", snap))
    return rows.drop("orgid")


def run_consolidate_exceptions(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """The three feeds of one snapshot, labelled, de-duplicated and numbered in report order."""
    snap = _snap(spark, root, snap)
    return number_exceptions(consolidate(*read_feeds(spark, root, snap)))


def run_exception_pages(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Each exception with its rank in its remark group and its report page."""
    return pages_table(run_consolidate_exceptions(spark, root, snap))


def run_exception_group_totals(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Records per remark group and the page on which each group total prints."""
    return totals_table(run_consolidate_exceptions(spark, root, snap))


def run_exception_report_body(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Every non-header report line at its page and line position."""
    return body_lines(run_consolidate_exceptions(spark, root, snap))


def run_exception_report(
    spark: SparkSession,
    root: str,
    snap: dt.date | None = None,
    report_date: dt.date | None = None,
    spec: ReportSpec = ReportSpec(),
    out: str | None = None,
) -> DataFrame:
    """Write the report as text, ordered by page and line; return its lines.
    The report date defaults to the snapshot date.  Feeds without any snapshot give a
    report with the failed tags alone, or the no-records banner."""
    snap = _snap(spark, root, snap)
    numbered = run_consolidate_exceptions(spark, root, snap)
    lines = report_lines(numbered, report_date or snap, spec)
    out = out or run_dir(spark, f"exception_report_{snap:%d-%m-%Y}" if snap else "exception_report")
    write_lines(lines, out, ["page", "pos"])
    return lines


def run_exception_report_wrapped(
    spark: SparkSession,
    root: str,
    snap: dt.date | None = None,
    report_date: dt.date | None = None,
    spec: ReportSpec = ReportSpec(),
    out: str | None = None,
) -> DataFrame:
    """Write the report with long names wrapped instead of overflowing their column; return every line
    but the page headers."""
    snap = _snap(spark, root, snap)
    body, groups = wrapped_lines(run_consolidate_exceptions(spark, root, snap))
    body = body.checkpoint()
    out = out or run_dir(spark, "exception_report_wrapped")
    write_lines(header_lines(report_pages(groups), report_date or snap, spec).unionByName(body), out, ["page", "pos"])
    return body


def run_exception_totals_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Group totals for every monthly snapshot in one job."""
    not_found = read_table(spark, root, "resign_notfound")
    matched = read_table(spark, root, "resign_matched")
    tags = read_table(spark, root, "tag_errors", columns=["custno"])
    return totals_all_snapshots(not_found, matched, tags)


def run_feed_snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows per snapshot of each partitioned feed."""
    return feed_counts(read_table(spark, root, "resign_notfound"), "resign_notfound").unionByName(
        feed_counts(read_table(spark, root, "resign_matched"), "resign_matched")
    )


# ---------------------------------------------------------------- per branch


def by_branch(not_found: DataFrame, branches: DataFrame) -> DataFrame:
    """Staff not found as customers, counted per branch of the directory.

    ``orgid`` is the branch number as 7-digit text.  The directory has one row
    per branch, so after a measured size check it is broadcast and the feed is
    never shuffled for the join.  Unknown or missing branch numbers keep their
    own rows with NULL branch fields."""
    directory = branches.select(
        F.format_string("%07d", F.col("brnbr")).alias("orgid"),
        F.col("brnbr").cast("bigint").alias("brnbr"),
        "brabbrv",
        "brname",
        map_code(F.format_string("%02d", F.col("brstcode")), STATE_CODES).alias("state_code"),
    )
    counts = not_found.groupBy("orgid").agg(
        F.count(F.lit(1)).alias("staff_rows"), F.count_distinct(F.nullif("staffid", F.lit(""))).alias("distinct_staff")
    )
    return counts.join(broadcast_if_small(directory), "orgid", "left").select(
        "orgid", "brnbr", "brabbrv", "brname", "state_code",
        F.col("staff_rows").cast("bigint"), F.col("distinct_staff").cast("bigint"),
    )


def run_exceptions_by_branch(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Staff not found as customers, counted per branch of the directory."""
    snap = _snap(spark, root, snap)
    not_found = read_snapshot(spark, root, "resign_notfound", snap)
    return by_branch(not_found, read_table(spark, root, "branches"))


# ---------------------------------------------------------------- across snapshots


def recurring_staff(not_found: DataFrame, matched: DataFrame) -> DataFrame:
    """Per feed and staff member, the snapshots in which they appear: how many,
    the first and the last.  Staff still listed month after month are the
    exceptions nobody has resolved.  Rows without a staff id cannot be tracked
    and are left out."""

    def per_staff(df: DataFrame, feed: str) -> DataFrame:
        return (
            df.where(F.col("staffid") != "")
            .groupBy("staffid")
            .agg(
                F.count_distinct("snap_date").alias("snapshots"),
                F.min("snap_date").alias("first_snap"),
                F.max("snap_date").alias("last_snap"),
                F.count(F.lit(1)).alias("rows"),
            )
            .select(F.lit(feed).alias("feed"), "staffid", F.col("snapshots").cast("bigint"),
                    "first_snap", "last_snap", F.col("rows").cast("bigint"))
        )

    return per_staff(not_found, "resign_notfound").unionByName(per_staff(matched, "resign_matched"))


def run_recurring_exception_staff(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and staff id, how many snapshots list them, first and last."""
    return recurring_staff(
        read_table(spark, root, "resign_notfound", columns=["snap_date", "staffid"]),
        read_table(spark, root, "resign_matched", columns=["snap_date", "staffid"]),
    )


def month_changes(not_found: DataFrame, matched: DataFrame, snap: dt.date | None) -> DataFrame:
    """The exceptions (remark and staff id) of a snapshot and the one before it: new, still open
    or resolved.  ``not_found`` and ``matched`` hold all snapshots; the one before is the
    latest earlier one in either of them."""
    named = matched.where(F.col("hrname") != F.col("custname")).select(
        F.lit(REMARK_NAME_DISCREPANCY).alias("remarks"), "staffid", "snap_date")
    earlier = not_found.select("snap_date").unionByName(matched.select("snap_date")).where(F.col("snap_date") < date_lit(snap))
    before = earlier.agg(F.max("snap_date")).first()[0]
    found = not_found.select("remarks", "staffid", "snap_date").unionByName(named)
    found = found.where((F.col("snap_date") == date_lit(snap)) | (F.col("snap_date") == date_lit(before))).select(
        F.trim(F.coalesce("remarks", F.lit(""))).alias("remarks"), F.trim("staffid").alias("staffid"),
        (F.col("snap_date") == date_lit(snap)).alias("now"))
    pairs = found.where(F.col("staffid") != "").groupBy("remarks", "staffid").agg(
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("then"))
    status = F.when(F.col("now") & F.col("then"), "open").when(F.col("now"), "new").otherwise("resolved")
    return pairs.select("remarks", "staffid", status.alias("status"))


def run_exception_month_changes(spark: SparkSession, root: str, snap: dt.date | None = None) -> DataFrame:
    """Which exceptions of a month are new, still open or resolved since the month before."""
    snap = _snap(spark, root, snap)
    return month_changes(
        read_table(spark, root, "resign_notfound", columns=["snap_date", "remarks", "staffid"]),
        read_table(spark, root, "resign_matched", columns=["snap_date", "staffid", "hrname", "custname"]), snap)


def run_exception_report_headers(
    spark: SparkSession, root: str, snap: dt.date | None = None, report_date: dt.date | None = None,
    spec: ReportSpec = ReportSpec(),
) -> DataFrame:
    """The six header lines of every page of the exception report."""
    snap = _snap(spark, root, snap)
    groups = group_pages(group_counts(run_consolidate_exceptions(spark, root, snap)))
    return header_lines(report_pages(groups), report_date or snap, spec).drop("kind")

"""The closed-form pagination against a line-by-line model of the report loop."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import exceptions as X
from ledgerloom.plans import branches as B

TWO_LINE = X.REMARK_NAME_DISCREPANCY


def model(groups):
    """Walk the report as a printer would: (page, pos, kind) of every body line.
    ``groups`` is a list of (remark, records)."""
    out, page, pos, linecnt = [], 0, 0, 0

    def header():
        nonlocal page, pos, linecnt
        page, pos, linecnt = page + 1, 7, 9

    def emit(kind):
        nonlocal pos
        out.append((page, pos, kind))
        pos += 1

    header()
    if not groups:
        for _ in range(5):
            emit("banner")
        return out
    for gi, (remark, n) in enumerate(groups):
        height = 2 if remark is not None and remark.strip() == TWO_LINE.strip() else 1
        if gi > 0:
            emit("blank"), emit("total"), emit("blank")
            header()
        for _ in range(n):
            emit("detail")
            linecnt += 1
            if height == 2:
                emit("continuation")
                linecnt += 1
            if linecnt >= 40:
                header()
    emit("blank"), emit("total")
    return out


def numbered(spark, groups):
    """Made-up numbered exception rows: ``records`` rows per (remark, records) group."""
    data, seq = [], 1
    for remark, n in groups:
        for i in range(n):
            data.append((seq, remark, f"S{seq:05d}"))
            seq += 1
    schema = "seq bigint, remarks string, staffid string"
    df = spark.createDataFrame(data, schema)
    for c in X.EXCEPTION_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select("seq", *X.EXCEPTION_COLUMNS)


CASES = [
    [],
    [("001 A", 30)],
    [("001 A", 31)],
    [("001 A", 32)],
    [("001 A", 62)],
    [(TWO_LINE, 15)],
    [(TWO_LINE, 16)],
    [("001 A", 31), (TWO_LINE, 17), ("005 B", 1)],
    [("001 A", 5), ("001 A ", 3), (TWO_LINE, 33), (None, 40)],
]


@pytest.mark.parametrize("groups", CASES, ids=[str(i) for i in range(len(CASES))])
def test_body_matches_line_model(spark, groups):
    body = X.body_lines(numbered(spark, groups))
    got = sorted((r.page, r.pos, r.kind) for r in body.collect())
    assert got == sorted(model(groups))


def test_total_pages_of_mixed_groups(spark):
    totals = X.totals_table(numbered(spark, [("001 A", 31), (TWO_LINE, 17), ("005 B", 1)]))
    assert [r.total_page for r in totals.orderBy("total_page").collect()] == [2, 4, 5]


def test_report_has_headers_on_every_page(spark):
    lines = X.report_lines(numbered(spark, [("001 A", 62)]), dt.date(2024, 3, 15))
    headers = lines.where("kind = 'header'").collect()
    assert sorted({r.page for r in headers}) == [1, 2, 3]
    first = [r.line for r in headers if r.page == 3 and r.pos == 1][0]
    assert first.endswith("PAGE : 3") and first.index("PAGE") == 54
    second = [r.line for r in headers if r.page == 1 and r.pos == 2][0]
    assert second.endswith("REPORT DATE : 15-03-2024") and second.index("REPORT DATE") == 79


def test_empty_report_is_header_and_banner(spark):
    lines = X.report_lines(numbered(spark, []), dt.date(2024, 3, 15)).collect()
    assert len(lines) == 11
    banner = sorted((r.pos, r.line) for r in lines if r.kind == "banner")
    assert banner[2][1] == " " * 44 + "*       NO RECORDS TODAY         *"


def test_name_comparison_rules(spark):
    # Made-up staff ids and names for the test.
    rows = [("A", "Ali", "ALI"), ("B", "Ali", "Ali "), ("C", "Ali", None), ("D", None, "Ali"), ("E", "Ali", "Ali")]
    matched = spark.createDataFrame(rows, "staffid string, hrname string, custname string")
    got = sorted(r.staffid for r in X.name_discrepancies(matched).collect())
    assert got == ["A", "B"]


def test_duplicates_differing_in_one_column_both_count(spark):
    m = spark.createDataFrame(
        [("S1", "Ali", "ALI", "P"), ("S1", "Ali", "ALI", "S"), ("S1", "Ali", "ALI", "S")],
        "staffid string, hrname string, custname string, primsec string",
    )
    empty_nf = spark.createDataFrame([], "remarks string")
    empty_tags = spark.createDataFrame([], "custno string")
    assert X.consolidate(empty_nf, m, empty_tags).count() == 2


def test_branch_lines_are_null_safe(spark):
    # A made-up branch directory for the test.
    b = spark.createDataFrame(
        [(5, None, "MAIN", "1 ROAD", None, None, None, 0), (6, "ABCD", "X", "Y", "Z", "W", "123", None)],
        "brnbr bigint, brabbrv string, brname string, addr1 string, addr2 string, addr3 string, "
        "phone string, brstcode int",
    )
    lines = {(r.brnbr, r.line_no): r.line for r in B.listing_lines(b).collect()}
    assert lines[(5, 3)] == " " * 80
    assert lines[(5, 1)].endswith("  0") and lines[(5, 1)].startswith("      5  ")
    assert lines[(6, 1)].endswith("   ") and "ABCD" in lines[(6, 1)]


def test_written_report_reads_back_in_page_order(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = f"{scratch}/report"
    lines = X.run_exception_report(spark, root, out=out)
    expected = [r.line for r in lines.orderBy("page", "pos").collect()]
    written = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as f:
            written += f.read().split("\n")[:-1]
    assert written == expected
    pages = lines.agg(F.max("page")).first()[0]
    assert lines.where("kind = 'header'").count() == 6 * pages


def test_branch_listing_is_one_file_in_order(spark, data_dir, scratch):
    out = f"{scratch}/listing"
    lines = B.run_branch_listing(spark, f"{data_dir}/sf0.001", out=out)
    parts = sorted(glob.glob(f"{out}/part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        written = f.read().split("\n")[:-1]
    assert written == [r.line for r in lines.orderBy("brnbr", "line_no").collect()]

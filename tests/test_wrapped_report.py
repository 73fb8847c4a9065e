"""The report with wrapped names against a loop that prints it line by line."""

import datetime as dt
import random

from conftest import rows

from ledgerloom.operators import paging
from ledgerloom.operators.paging import place_on_pages
from ledgerloom.plans import exceptions as X


def printed(records):
    """Page, position, kind and line of a report, printed in order with a line counter."""
    out, page, counter, count, current = [], 0, 40, 0, object()
    put = lambda kind, line, at: out.append((page, at, kind, line))

    def total(last):
        put("blank", "", counter - 2)
        put("total", f"TOTAL RECORDS = {count}", counter - 1)
        if not last:
            put("blank", "", counter)

    cut = lambda name: [name[i:i + 40] for i in range(0, len(name or ""), 40)] or [""]
    for r in records:
        if not out or r["remarks"] != current:
            if out:
                total(False)
            page, counter, count, current = page + 1, 9, 0, r["remarks"]
        text = {c: r[c] or "" for c in X.EXCEPTION_COLUMNS}
        first, *more = cut(r["hrname"])
        lines = [("detail", "".join((first if c == "hrname" else text[c]).ljust(w) for c, w in X.DETAIL_WIDTHS))]
        lines += [("wrap", " " * 26 + x) for x in more]
        if text["remarks"].strip(" ") == "004 NAME DISCREPANCY":
            lines += [("continuation", " " * 27 + x.ljust(40)) for x in cut(r["custname"])]
        for kind, line in lines:
            put(kind, line, counter - 2)
            counter += 1
        count += 1
        if counter >= 40:
            page, counter = page + 1, 9
    total(True)
    return sorted(out)


def test_equals_a_printed_report(spark, monkeypatch):
    monkeypatch.setattr(paging, "RUN", 4)  # several levels of runs
    rng = random.Random(8)
    name = lambda: rng.choice([None, "", "n" * 40, "n" * 41, "x" * rng.randrange(1, 90), "y" * rng.randrange(1, 2000)])
    remarks = [*["001 LEFT"] * 150, *[X.REMARK_NAME_DISCREPANCY] * 200, *["006 A"] * 31, "007 B", *[None] * 70]
    records = [{**dict.fromkeys(X.EXCEPTION_COLUMNS), "remarks": r, "staffid": str(i), "hrname": "short" if r == "006 A" else name(), "custname": name()}
               for i, r in enumerate(remarks)]
    numbered = spark.createDataFrame([(i + 1, *r.values()) for i, r in enumerate(records)],
                                     "seq long, " + ", ".join(f"{c} string" for c in X.EXCEPTION_COLUMNS))
    body, _ = X.wrapped_lines(numbered.repartition(5))
    assert sorted(map(tuple, body.collect())) == printed(records)
    banner, _ = X.wrapped_lines(numbered.limit(0))
    assert rows(banner) == rows(X.body_lines(numbered.limit(0)))


def test_short_names_change_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    numbered = X.run_consolidate_exceptions(spark, root).where("length(hrname) <= 40 or hrname is null").where("length(custname) <= 40 or custname is null")
    numbered = X.number_exceptions(numbered.select(*X.EXCEPTION_COLUMNS)).checkpoint()
    assert rows(X.wrapped_lines(numbered)[0]) == rows(X.body_lines(numbered))


def test_written_report_has_headers_on_every_page(spark, data_dir, scratch):
    body = X.run_exception_report_wrapped(spark, f"{data_dir}/odd", report_date=dt.date(2027, 1, 4), out=f"{scratch}/report")
    pages = body.agg({"page": "max"}).first()[0]
    lines = spark.read.text(f"{scratch}/report")
    assert lines.count() == body.count() + 6 * pages
    assert lines.where("value like 'REPORT ID%'").count() == pages


def test_no_records(spark):
    placed, ends = place_on_pages(spark.createDataFrame([], "group long, rank long, height int, record string"), 31)
    assert placed.count() == ends.count() == 0

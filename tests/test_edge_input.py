"""Jobs on empty feeds, odd bytes and dates far apart, and dated runs from the command line."""

import datetime as dt

import pytest
from conftest import rows

from ledgerloom import __main__ as cli
from ledgerloom.plans import addresses as A
from ledgerloom.plans import exceptions as X
from ledgerloom.plans import phones as P


def test_report_of_empty_feeds(spark, data_dir, scratch):
    for name in ("resign_notfound", "resign_matched", "tag_errors"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    lines = X.run_exception_report(spark, scratch).collect()
    assert {r.page for r in lines} == {1} and any("NO RECORDS TODAY" in r.line for r in lines)
    assert len(X.run_exception_report_headers(spark, scratch).collect()) == 6


def test_headers_and_body_leave_no_gap(spark, data_dir):
    root = f"{data_dir}/odd"
    places = {}
    for df in (X.run_exception_report_headers(spark, root), X.run_exception_report_body(spark, root)):
        for r in df.collect():
            places.setdefault(r.page, []).append(r.pos)
    assert sorted(places) == list(range(1, max(places) + 1))
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


def test_slot_profile_of_an_empty_extract(spark):
    got = A.slot_profile(spark.createDataFrame([], A.EXTRACT_SCHEMA))
    assert rows(got) == [(i, 0, 0, 0, 0, 0) for i in range(1, 6)]


def test_backfill_from_the_first_year(spark, data_dir):
    phones = P.read_phones(spark, f"{data_dir}/odd").limit(300).cache()
    got = P.backfill_rows(phones, dt.date(1, 1, 1), dt.date(2026, 12, 31)).cache()
    for day in (dt.date(2026, 3, 1), dt.date(2024, 2, 29), dt.date(1995, 7, 15), dt.date(2026, 12, 31)):
        assert rows(got.where(got.batch_date == day).drop("batch_date")) == rows(P.anniversary_rows(phones, day))
    with pytest.raises(ValueError):
        P.backfill_rows(phones, dt.date(2026, 1, 2), dt.date(2026, 1, 1))


def test_dated_runs_from_the_command_line(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.001"
    cli.main(["exception_report", root, "--snap", "2026-11-30", "--report-date", "2026-12-02", "--out", f"{scratch}/report"])
    report = [r.value for r in spark.read.text(f"{scratch}/report").collect()]
    assert any("REPORT DATE : 02-12-2026" in x for x in report)
    cli.main(["anniversary_reset", root, "--run-date", "2026-12-09", "--show", "1000"])
    shown = capsys.readouterr().out
    want = P.run_anniversary_reset(spark, root, dt.date(2026, 12, 8))
    assert shown.count("-12-08") == want.count()
    with pytest.raises(SystemExit):
        cli.main(["branch_listing", root, "--snap", "2026-11-30"])

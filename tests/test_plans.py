"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from ledgerloom.plans import addresses as A
from ledgerloom.plans import exceptions as X
from ledgerloom.plans import master as M
from ledgerloom.plans import phones as P


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_keyed_updates_run_in_the_jvm_with_one_scan_per_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    p = plan(A.updates_keyed(A.flatten_slots(A.read_extract(spark, root)), M.parse_master(M.read_master(spark, root))))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("acct_extract.parquet") == 1
    assert p.count("address_master.parquet") == 1
    # keep-first reduces each key inside the map tasks before the shuffle
    assert "partial_min" in p


def test_relational_reduces_extract_before_the_join(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    p = plan(A.updates_relational(A.read_extract(spark, root), M.parse_master(M.read_master(spark, root))))
    assert p.count("acct_extract.parquet") == 1
    assert "LeftSemi" in p


def test_anniversary_filter_reaches_the_scan(spark, data_dir):
    df = P.anniversary_rows(P.read_phones(spark, f"{data_dir}/sf0.001"), dt.date(2024, 3, 15))
    p = plan(df)
    assert "EqualTo(updtmm,3)" in p and "EqualTo(updtdd,15)" in p and "LessThan(updtyy,2024)" in p


def test_snapshot_filter_reaches_the_scan(spark, data_dir):
    nf, ma, _ = X.read_feeds(spark, f"{data_dir}/sf0.001", dt.date(2026, 12, 31))
    for df in (nf, ma):
        assert "EqualTo(snap_date,2026-12-31)" in plan(df)


def test_report_pages_join_groups_by_broadcast(spark, data_dir):
    numbered = X.run_consolidate_exceptions(spark, f"{data_dir}/sf0.001")
    p = plan(X.pages_table(numbered))
    # detail rows meet the per-group table through a broadcast, never a shuffle
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p

"""References found for extract rows that lack them, measured on hidden ones."""

import pytest
from conftest import rows
from pyspark.sql import functions as F

from ledgerloom.plans import addresses as A
from ledgerloom.plans import linkage as L
from ledgerloom.plans import master as M


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_hidden_references_come_back(spark, data_dir, scratch, table):
    root = f"{data_dir}/{table}"
    got = L.run_recover_address_references(spark, root, f"{scratch}/out").collect()
    flat = A.flatten_slots(A.read_extract(spark, root)).collect()
    assert sorted((r.rec_no, r.slot) for r in got) == sorted((r.rec_no, r.slot) for r in flat if not r.addref or r.rec_no % 10 == 0)
    truth = {(r.rec_no, r.slot): r.addref for r in flat}
    lines = {(r.custno, r.addref) for r in M.parse_master(M.read_master(spark, root)).collect()}
    found = [(r.addref, truth[r.rec_no, r.slot]) for r in got if r.hidden and r.addref]
    possible = [r.addref == truth[r.rec_no, r.slot] for r in got if r.hidden and (r.custno, truth[r.rec_no, r.slot]) in lines]
    right = sum(a == b for a, b in found)
    report = spark.read.parquet(f"{scratch}/out/report").first()
    assert (report.found, report.right, report.in_master, report.recovered) == (len(found), right, len(possible), sum(possible))
    assert report.share_right >= 0.95 and report.share_recovered >= 0.95
    assert {r.addref for r in got} <= {a for _, a in lines} | {None}


def test_hidden_references_are_not_used(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    flat, parsed = A.flatten_slots(A.read_extract(spark, root)), M.parse_master(M.read_master(spark, root))
    changed = flat.withColumn("addref", F.when((F.col("rec_no") % 10 == 0) & (F.col("addref") != ""), F.lit("00000000001")).otherwise(F.col("addref")))
    found = lambda rows_: rows(L.recover_references(rows_, parsed).select("rec_no", "slot", "found"))
    assert found(flat) == found(changed)


def test_nothing_known(spark):
    """Without known references, a row still gets the address that agrees with it."""
    flat = spark.createDataFrame([(1, 1, "c1", "Here", "11111", "01", ""), (2, 1, "c1", "There", "99999", "05", ""), (3, 1, "c2", "", "", "", "")],
                                 "rec_no long, slot int, custno string, town string, postcode string, state_id string, addref string")
    master = spark.createDataFrame([("c1", "a1", "HERE", "11111", "01"), ("c1", "a2", "ELSEWHERE", "22222", "02")],
                                   "custno string, addref string, city string, zip string, stateid string")
    assert {r.rec_no: r.found for r in L.recover_references(flat, master).collect()} == {1: "a1", 2: None, 3: None}
    assert L.recovery_report(L.recover_references(flat.limit(0), master), master).first().share_right is None

"""Applying the keyed updates to the master settles every update that the
master's field widths can hold."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import addresses as A
from ledgerloom.plans import apply_updates as U
from ledgerloom.plans import master as M


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rerun_after_apply_leaves_only_what_cannot_fit(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = M.read_master(spark, root)
    flat = A.flatten_slots(A.read_extract(spark, root))
    updates = A.updates_keyed(flat, M.parse_master(lines))
    applied = U.apply_updates(lines, updates).select("line_no", "line")
    again = A.updates_keyed(flat, M.parse_master(applied))
    left = {r.addref for r in again.collect()}
    # A town that is too long is cut, and an update without a state leaves the old one.
    with_state = M.parse_master(lines).where("statex <> ''").select("addref").distinct()
    stateless = updates.where("state_code = ''").join(with_state, "addref", "left_semi")
    cannot = updates.where((F.length("town") > 25) | (F.col("addref") == "")).unionByName(stateless)
    assert left == {r.addref for r in cannot.collect()}


def test_long_lines_keep_their_end_and_old_values_go_as_documented(spark):
    fields = {f.name: f for f in M.MASTER_LAYOUT.fields}

    def line(addref, end, **values):
        text = [" "] * 292
        for name, value in {"addref": addref, **values}.items():
            f = fields[name]
            text[f.start - 1 : f.start - 1 + len(value)] = value
        return "".join(text) + end

    old = dict(city="OLD", statex="JOH", stateid="01", zip="11111", zip2="2222", country="MALAYSIA")
    lines = spark.createDataFrame([(1, line("00000000001", "THE END", **old)), (2, line("00000000002", "", **old)), (3, "")],
                                  "line_no long, line string")
    updates = spark.createDataFrame(
        [("1", "00000000001", "NEW", "", "11111", "MALAYSIA"), ("2", "00000000002", "NEW", "KED", "33333", "MALAYSIA")],
        "custno string, addref string, town string, state_code string, postcode string, country string")
    got = {r.line_no: r for r in U.apply_updates(lines, updates).collect()}
    assert got[1].line == line("00000000001", "THE END", **{**old, "city": "NEW"})
    assert got[2].line == line("00000000002", "", **{**old, "city": "NEW", "statex": "KED", "stateid": "02", "zip": "33333", "zip2": ""})
    assert (got[3].line, got[3].change) == ("", "unchanged")


def test_apply_keeps_unrelated_positions_and_numbers_new_lines(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = M.read_master(spark, root)
    updates = A.updates_keyed(A.flatten_slots(A.read_extract(spark, root)), M.parse_master(lines))
    applied = U.apply_updates(lines, updates)
    before = {r.line_no: r.line for r in lines.collect()}
    after = {r.line_no: (r.line, r.change) for r in applied.collect()}
    assert set(before) <= set(after)
    for no, old in before.items():
        new, change = after[no]
        if change == "unchanged":
            assert new == old
        else:
            padded = old.ljust(292)
            # name and address lines (positions 24-243) are untouched
            assert new[23:243] == padded[23:243]
    added = sorted(no for no, (_, c) in after.items() if c == "added")
    assert added == list(range(max(before) + 1, max(before) + 1 + len(added)))
    assert len(added) == updates.where("NOT in_master AND addref <> ''").count()

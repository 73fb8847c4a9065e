"""Exceptions followed over all snapshots, with a stop between any two files, against plain loops."""

import os

import pyarrow.parquet as pq
import pytest
from conftest import rows

from ledgerloom.plans import exceptions as X
from ledgerloom.streaming import exception_lifecycle as L
from ledgerloom.streaming.jobs import drain


def expected(root):
    seen, snaps = {}, set()
    for name in ("resign_notfound", "resign_matched"):
        for r in pq.read_table(f"{root}/{name}.parquet").to_pylist():
            snaps.add(r["snap_date"])
            if name == "resign_matched":
                if None in (r["hrname"], r["custname"]) or r["hrname"] == r["custname"]:
                    continue
                r["remarks"] = X.REMARK_NAME_DISCREPANCY
            if (r["staffid"] or "").strip(" "):
                seen.setdefault(((r["remarks"] or "").strip(" "), r["staffid"].strip(" ")), set()).add(r["snap_date"])
    out, snaps = [], sorted(snaps)
    for key, own in seen.items():
        opened = None
        for s in snaps:
            if s in own and opened is None:
                opened = s
            elif s not in own and opened is not None:
                out.append((*key, opened, s))
                opened = None
        if opened is not None:
            out.append((*key, opened, None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_snapshots_at_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = rows(L.run_exception_lifecycle_stream(spark, root))
    assert got == expected(root) and any(r[3] for r in got)
    changes = X.run_exception_month_changes(spark, root).collect()
    last = X.latest_snapshot(spark, root)
    assert sorted(r[:2] for r in got if r[2] == last) == sorted((r.remarks, r.staffid) for r in changes if r.status == "new")
    assert sorted(r[:2] for r in got if r[3] == last) == sorted((r.remarks, r.staffid) for r in changes if r.status == "resolved")


def test_snapshots_arrive_in_turn_with_restarts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    inboxes = {n: f"{scratch}/{n}.parquet" for n in ("resign_notfound", "resign_matched")}
    tables = {n: pq.read_table(f"{root}/{n}.parquet") for n in inboxes}
    snaps = sorted({d for t in tables.values() for d in t["snap_date"].to_pylist()})
    for path in inboxes.values():
        os.makedirs(path)
    for snap in snaps:
        for name, table in tables.items():
            own = table.filter([d == snap for d in table["snap_date"].to_pylist()])
            half = own.num_rows // 2
            # The first half arrives twice.
            for i, part in enumerate([own.slice(0, half), own.slice(half), own.slice(0, half)]):
                pq.write_table(part, f"{inboxes[name]}/{snap}-{i}.parquet")
        drain(L.lifecycle_stream(spark, *inboxes.values(), f"{scratch}/out", files_per_trigger=2))
        so_far = f"{scratch}/until-{snap}"
        os.makedirs(so_far)
        for name, table in tables.items():
            pq.write_table(table.filter([d <= snap for d in table["snap_date"].to_pylist()]), f"{so_far}/{name}.parquet")
        assert rows(L.read_lifecycles(spark, f"{scratch}/out")) == expected(so_far)

"""Joint holder groups and daily updates against plain loops over the same rows."""

import pytest
from conftest import rows

from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_joint_holders(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    flat = A.flatten_slots(A.read_extract(spark, root)).collect()
    group = {r.custno: r.custno for r in flat}
    records = {}
    for r in flat:
        records.setdefault(r.rec_no, set()).add(r.custno)
    changed = True
    while changed:
        changed = False
        for held in records.values():
            least = min(group[c] for c in held)
            for c in held:
                changed |= group[c] != least
                group[c] = least
    size = {}
    for g in group.values():
        size[g] = size.get(g, 0) + 1
    assert rows(A.run_joint_holder_groups(spark, root)) == sorted(((c, g, size[g]) for c, g in group.items()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_runs_in_turn(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    daily = spark.read.parquet(f"{root}/acct_extract_daily.parquet")
    master = {r.addref: (r.city, r.zip, r.statex, r.country)
              for r in M.first_per_addref(M.parse_master(M.read_master(spark, root))).collect()}
    want = []
    for (day,) in sorted(tuple(r) for r in daily.select("run_date").distinct().collect()):
        for r in A.recode_extract(A.flatten_slots(daily.where(daily.run_date == day))).collect():
            new, had = (r.town, r.postcode, r.state_code, r.country), r.addref in master
            if master.get(r.addref) != new:
                want.append((day, r.custno, r.addref, r.town, r.state_code, r.postcode, r.country, had))
                master[r.addref] = (r.town[:25].rstrip(" "), r.postcode[:5], r.state_code[:3], r.country[:10])
    assert rows(A.run_address_updates_keyed_history(spark, root)) == sorted(want, key=repr)

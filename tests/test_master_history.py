"""The master's history against the master after each run, kept in a plain dictionary."""

import pytest
from conftest import rows

from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M
from ledgerloom.plans import master_history as H


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_master_after_each_run(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    parsed = M.parse_master(M.read_master(spark, root))
    master = {r.addref: (r.city, r.zip, r.statex, r.country) for r in M.first_per_addref(parsed).collect()}
    history = H.run_address_master_history(spark, root)
    want = {ref: [(*values, None, None)] for ref, values in master.items()}
    daily = spark.read.parquet(f"{root}/acct_extract_daily.parquet")
    updates = A.updates_history(daily, parsed).collect()
    for day in sorted({r.run_date for r in updates}):
        for r in (r for r in updates if r.run_date == day):
            values = tuple(v.strip(" ") for v in (r.town[:25], r.postcode[:5], r.state_code[:3], r.country[:10]))
            if master.get(r.addref) == values:
                continue
            master[r.addref] = values
            before = want.setdefault(r.addref, [])
            if before:
                before[-1] = (*before[-1][:5], day)
            before.append((*values, day, None))
        assert rows(H.in_force(history, day)) == sorted(((k, *v) for k, v in master.items()), key=repr)
    assert max(map(len, want.values())) > 1
    assert rows(history) == sorted(((k, *p) for k, ps in want.items() for p in ps), key=repr)


def test_unchanged_values_begin_no_period(spark):
    """Made-up updates: a cut town comes back every day, and one address returns to what it was."""
    first = spark.createDataFrame([("1", "A", "1", "X", "C")], "addref string, city string, zip string, statex string, country string")
    updates = spark.sql("""select * from values ('1', date'2026-01-02', 'B'), ('1', date'2026-01-03', 'A'), ('2', date'2026-01-02', repeat('t', 30)),
        ('2', date'2026-01-03', repeat('t', 26)) as (addref, run_date, town)""").selectExpr("*", "'1' postcode", "'X' state_code", "'C' country")
    got = [(r.addref, r.city, str(r.valid_from), str(r.valid_to)) for r in H.periods(first, updates).collect()]
    assert sorted(got) == [("1", "A", "2026-01-03", "None"), ("1", "A", "None", "2026-01-02"), ("1", "B", "2026-01-02", "2026-01-03"),
                           ("2", "t" * 25, "2026-01-02", "None")]

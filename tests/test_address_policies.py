"""Small hand-built cases where the keyed and relational policies differ."""

import pytest

from ledgerloom.plans import addresses as A
from ledgerloom.plans import master as M

# Made-up customer, address and reference numbers for the test.
BASE = dict(custno="00000000001", town="IPOH", postcode="30000", state_id="08", addref=42)
MASTER = dict(custno="00000000042", addref="00000000042", city="IPOH", statex="PRK", stateid="08",
              zip="30000", country="MALAYSIA")


def master_line(**f) -> str:
    """A positional address line built with plain string slicing."""
    line = [" "] * 292
    for name, start, width in [("custno", 1, 11), ("addref", 13, 11), ("city", 244, 25), ("statex", 269, 3),
                               ("stateid", 272, 2), ("zip", 274, 5), ("country", 283, 10)]:
        v = (f.get(name) or "")[:width].ljust(width)
        line[start - 1:start - 1 + width] = list(v)
    return "".join(line)


def wide(spark, slots):
    """One extract record per entry; each entry is a list of slot dicts."""
    recs = []
    for rec_no, rec in enumerate(slots):
        row = {"rec_no": rec_no}
        for i in range(1, 6):
            s = rec[i - 1] if i <= len(rec) else {}
            row.update({f"custno{i}": s.get("custno", ""), f"town{i}": s.get("town"),
                        f"postcode{i}": s.get("postcode"), f"state_id{i}": s.get("state_id"),
                        f"addref{i}": s.get("addref")})
        recs.append(row)
    return spark.createDataFrame(recs, A.EXTRACT_SCHEMA)


def run(spark, extract_slots, masters):
    w = wide(spark, extract_slots)
    lines = spark.createDataFrame([(i, master_line(**m)) for i, m in enumerate(masters)], "line_no bigint, line string")
    parsed = M.parse_master(lines)
    keyed = A.updates_keyed(A.flatten_slots(w), parsed).collect()
    relational = A.updates_relational(w, parsed).collect()
    return len(keyed), len(relational)


def ex(**changes):
    return [{**BASE, **changes}]


CASES = [
    ("none", [ex()], [MASTER], (0, 0)),
    ("postcode differs", [ex(postcode="30001")], [MASTER], (1, 1)),
    ("state 17 excluded", [ex(state_id="17", postcode="30001")], [MASTER], (0, 0)),
    ("state two spaces excluded", [ex(state_id="  ", postcode="30001")], [MASTER], (0, 0)),
    ("no master line", [ex()], [], (1, 0)),
    ("master country blank", [ex()], [{**MASTER, "country": ""}], (1, 1)),
    ("second master line differs", [ex()], [MASTER, {**MASTER, "zip": "99999"}], (0, 1)),
    ("second extract row differs", [ex(), ex(postcode="30001")], [MASTER], (0, 1)),
    ("two extract rows differ", [ex(postcode="30001"), ex(postcode="30002")], [MASTER], (1, 2)),
    ("first row excluded, second differs", [ex(state_id="17"), ex(postcode="30001")], [MASTER], (1, 1)),
    ("unmapped state", [ex(state_id="99")], [MASTER], (1, 0)),
    ("empty state id", [ex(state_id="", postcode="30001")], [MASTER], (0, 1)),
    ("all-space customer number", [ex(custno="   ", postcode="30001")], [MASTER], (0, 1)),
    ("extract town padded", [ex(town="IPOH   ")], [MASTER], (0, 1)),
    ("town longer than 25", [ex(town="TAMAN BUKIT INDAH JAYA BAR")],
     [{**MASTER, "city": "TAMAN BUKIT INDAH JAYA BA"}], (1, 1)),
    ("missing addref", [ex(addref=None)], [MASTER], (1, 0)),
    ("empty slot before an occupied one", [[{"custno": ""}, {**BASE, "postcode": "30001"}]], [MASTER], (1, 1)),
]


@pytest.mark.parametrize("name,extract,masters,expected", CASES, ids=[c[0] for c in CASES])
def test_policies(spark, name, extract, masters, expected):
    assert run(spark, extract, masters) == expected


def test_keyed_output_is_unique_per_key(spark, data_dir):
    updates = A.run_address_updates_keyed(spark, f"{data_dir}/odd")
    assert updates.count() == updates.select("addref").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    parsed = M.parse_master(M.read_master(spark, root))
    base = sorted(map(tuple, A.updates_keyed(A.flatten_slots(A.read_extract(spark, root)), parsed).collect()))
    shuffled = A.read_extract(spark, root).repartition(7)
    again = sorted(map(tuple, A.updates_keyed(A.flatten_slots(shuffled), parsed.repartition(3)).collect()))
    assert base == again


def test_approx_distinct_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    flat = A.flatten_slots(A.read_extract(spark, root))
    exact = flat.where("addref <> ''").select("addref").distinct().count()
    est = A.run_approx_distinct_addrefs(spark, root).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_sample_is_repeatable_and_sized(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    updates = A.run_address_updates_keyed(spark, root)
    n = updates.count()
    a = sorted(map(tuple, A.sample_updates(updates, 0.2, seed=3).collect()))
    b = sorted(map(tuple, A.sample_updates(updates.repartition(5), 0.2, seed=3).collect()))
    assert a == b
    assert abs(len(a) - n * 0.2) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1
    assert len({r[1] for r in a}) == len(a)

"""Kinds of name discrepancies against a trial of all pairings; the names are made up."""

import random
import re
from collections import Counter
from itertools import permutations

from ledgerloom.plans.name_kinds import discrepancy_kinds, run_name_discrepancy_kinds


def one_edit(x, y):
    if len(x) > len(y):
        x, y = y, x
    i = next((i for i, (c, d) in enumerate(zip(x, y)) if c != d), len(x))
    return len(y) - len(x) <= 1 and (x[i + 1:] == y[i + 1:] if len(x) == len(y) else x[i:] == y[i + 1:])


def kind(a, b):
    a, b = (re.findall("[^ .]+", n.upper()) for n in (a, b))
    if a == b:
        return "format"
    if sorted(a) == sorted(b):
        return "order"
    if (a and not Counter(a) - Counter(b)) or (b and not Counter(b) - Counter(a)):
        return "partial"
    for name, alike in (("abbreviation", lambda x, y: x.startswith(y) or y.startswith(x)), ("spelling", one_edit)):
        if len(a) == len(b) and any(all(map(alike, a, p)) for p in permutations(b)):
            return name
    return "different"


def test_equals_a_trial_of_all_pairings(spark):
    rng = random.Random(4)
    known = [("Ali bin Abu", "ALI BIN  ABU."), ("Abu Ali", "Ali Abu"), ("Ali Abu", "Ali"), ("A. Abu", "Ali Abu"), ("Aly Abu", "Ali Abu"),
             ("Ali", "Tan"), ("", "Ali"), (" ", "."), ("A A", "A"), ("Ab Abc", "Abd Ab"), ("A " * 30, "Ab " * 30)]
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(1, 4)))
    rows = known + [(" ".join(word() for _ in range(rng.randrange(1, 5))), " ".join(word() for _ in range(rng.randrange(1, 5)))) for _ in range(600)]
    df = spark.createDataFrame([(a, b, str(i)) for i, (a, b) in enumerate(rows)], "hrname string, custname string, staffid string")
    df = df.selectExpr("*", "'c' custno", "'n' acctnoc").repartition(4)
    got = {int(r.staffid): r.kind for r in discrepancy_kinds(df).collect()}
    want = {i: kind(a, b) if len(a) < 60 else "abbreviation" for i, (a, b) in enumerate(rows)}
    assert got == want and len(set(want.values())) == 6
    swapped = df.selectExpr("staffid", "custno", "acctnoc", "custname hrname", "hrname custname")
    assert {int(r.staffid): r.kind for r in discrepancy_kinds(swapped).collect()} == got


def test_every_discrepancy_has_a_kind(spark, data_dir):
    got = run_name_discrepancy_kinds(spark, f"{data_dir}/sf0.01").collect()
    assert got and all(r.kind == kind(r.hrname, r.custname) for r in got)

"""Source targets against a plain loop, and the selection's totals."""

import random
from collections import defaultdict

import pytest

from ledgerloom.llm.source_mix import mix_sources, repeated_by_copies

SCHEMA = "doc_id long, text string, source string, taken string"


def targets(sizes, weights=(1.0, 2.0, 3.0), most=3):
    """Share by weight, hold back what is above the limit, and share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        goal = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and goal[s] > most * sizes[s]}
        if not above:
            return goal
        full |= above


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(2)
    rows = []
    for name, n in (("a", 900), ("b", 40), ("B", 60), ("é", 30), ("z", 1), (None, 50), ("", 20)):
        rows += [(len(rows) + i, "w " * int(rng.lognormvariate(4, 1)), name, "own") for i in range(n)]
    rows += [(9000, None, "a", None), (9001, "", "only empty", None), (None, "x y z", "b", None), (None, "x y z", "b", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df, rows, mix_sources(df).collect(), mix_sources(df.repartition(5)).collect()


def test_targets_and_totals(mixed):
    _, rows, got, _ = mixed
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[r.source] += r.taken
    for s, goal in want.items():
        assert abs(taken[s] - goal) <= max(0.02 * goal, 3)
    assert len(got) == len(rows)


def test_reruns_agree(mixed):
    _, _, first, second = mixed
    key = lambda r: (r.doc_id is None, r.doc_id, r.copies)
    assert [r.copies for r in sorted(first, key=key)] == [r.copies for r in sorted(second, key=key)]


def test_copies_become_rows(mixed):
    df, _, got, _ = mixed
    assert repeated_by_copies(mix_sources(df)).count() == sum(r.copies for r in got)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0

"""Settled address versions against the rounds written as a plain loop."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans.versions import best_versions, run_best_address_versions


def settled(sources):
    """addref -> (version, versions, support); each source is a list of (addref, version)."""
    weights, picks = [1.0] * len(sources), None
    counts = [Counter(s) for s in sources]
    known = defaultdict(set)
    for a, v in set().union(*counts):
        known[a].add(v)
    for _ in range(20):
        sums = {a: {v: sum(w * c[a, v] for w, c in zip(weights, counts)) for v in vs} for a, vs in known.items()}
        new = {a: min(v for v, s in vs.items() if s >= max(vs.values()) - 1e-9) for a, vs in sums.items()}
        if new == picks:
            break
        picks = new
        weights = [sum(n for (a, v), n in c.items() if picks[a] == v) / len(s) if s else 0.0 for s, c in zip(sources, counts)]
    return {a: (v, len(known[a]), pytest.approx(sums[a][v] / sum(sums[a].values()))) for a, v in picks.items()}


def test_planted_errors_are_outvoted(spark):
    """Two careful sources outvote a careless one with more rows, in any order of rows."""
    rng = random.Random(1)
    rows = [[(f"a{i}", f"T{i}" if rng.random() < right else f"X{rng.randrange(9)}", "1", "S") for i in range(300) for _ in range(copies)]
            for right, copies in ((0.97, 1), (0.97, 1), (0.3, 2))]
    frames = [spark.createDataFrame(rng.sample(r, len(r)), "addref string, town string, postcode string, state_code string") for r in rows]
    got = best_versions(frames)
    assert got.where(F.col("town") == F.concat(F.lit("T"), F.substring("addref", 2, 9))).count() > 290
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, best_versions([f.repartition(7) for f in frames]).collect()))

"""Vector codes against a comparison with every entry, in plain integers."""

import hashlib
import math
import os

import numpy as np
import pytest

from ledgerloom.llm.vector_codes import SplitTree, encode_vectors, run_vector_codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """(id, label, code, error) of each row, and the digest of the codebooks."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [np.array([v[k * width:(k + 1) * width] for _, v, _ in kept], dtype=object) for k in range(parts)]
    books = [c[:entries].copy() for c in cut]

    def assigned(k):
        squares = np.stack([((cut[k] - e) ** 2).sum(1) for e in books[k]], 1).astype(np.int64)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        for k in range(parts):
            codes, _ = assigned(k)
            for e in set(codes.tolist()):
                members = cut[k][codes == e]
                books[k][e] = [s // len(members) for s in members.sum(0)]
    found = [assigned(k) for k in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, label, "".join(f"{f[0][n]:02x}" for f in found), int(sum(f[1][n] for f in found))) for n, (i, _, label) in enumerate(kept)], digest


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_codes_equal_a_plain_search(spark, data_dir, table):
    root = os.path.join(data_dir, table)
    want, digest = plain_codes([(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()])
    sums = {}
    for _, label, _, error in want:
        sums[label] = sums.get(label, 0) + error
    got = sorted(map(tuple, run_vector_codes(spark, root).collect()))
    assert got == [(i, code, error, sums[label], digest) for i, label, code, error in want]


def test_tree_finds_the_nearest_entry():
    rng = np.random.default_rng(2)
    for high, n, d in ((3, 256, 2), (3, 200, 3), (40, 256, 2), (900, 256, 16), (2**26, 100, 16), (1, 256, 4), (5, 1, 1)):
        entries, queries = rng.integers(-high, high, (n, d)), rng.integers(-high, high, (2000, d))
        squares = np.stack([((queries - e) ** 2).sum(1) for e in entries], 1)
        number, best = SplitTree(entries).nearest(queries)
        assert (best == squares.min(1)).all() and (number == squares.argmin(1)).all()


def test_tree_skips_groups(monkeypatch):
    """On clustered entries, most distances are never computed."""
    from ledgerloom.llm import vector_codes

    rng, seen, real = np.random.default_rng(5), [], vector_codes.squared_distances
    middles = rng.integers(-50_000, 50_000, (16, 8))
    entries, queries = (np.repeat(middles, n, axis=0) + rng.integers(-300, 300, (16 * n, 8)) for n in (16, 100))
    tree = SplitTree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: seen.append(len(a) * len(b)) or real(a, b))
    tree.nearest(queries)
    assert sum(seen) < 0.3 * len(entries) * len(queries)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(3, [0.5, -0.25, 1.0]), (None, [0.5, -0.25, 1.0]), (3, [0.5, -0.25, 1.0]), (4, [100_000.0, -100_000.0, 0.0])]
    bad = [(0, None), (1, []), (2, [nan, 0.0, 0.0]), (5, [0.0, inf, 0.0]), (6, [None, 0.0, 0.0]), (7, [1e30, 0.0, 0.0]), (8, [1.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame([(i, v, "own", 1) for i, v in good + bad], "vec_id long, embedding array<double>, code string, n int")
    coded, books = encode_vectors(df, parts=2)
    got = coded.collect()
    assert sorted((str(r.vec_id), r.error, r.n) for r in got) == [("3", 0, 1), ("3", 0, 1), ("4", 0, 1), ("None", 0, 1)]
    assert [b.shape for b in books] == [(4, 2), (4, 2)] and len({r.code for r in got}) == 2
    none, books = encode_vectors(df.limit(0))
    assert none.count() == 0 and books == []

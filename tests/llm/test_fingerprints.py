"""Chunk boundaries against a byte-by-byte hash, and likeness of edited texts."""

import random

import numpy as np

from ledgerloom.llm import fingerprints as fp


def test_gear_hash_by_definition():
    data = np.random.default_rng(1).integers(0, 256, 500, dtype=np.uint8)
    h, want = 0, []
    for b in data.tolist():
        h = ((h << 1) + int(fp.GEAR[b])) % 2**64
        want.append(h)
    assert fp.gear_hashes(data).tolist() == want


def test_chunks_cover_the_text_and_stretches_do_not_matter(monkeypatch):
    data = random.Random(2).randbytes(30_000) + b"a" * 5000
    ends = fp.cut_points(data)
    lengths = np.diff([0, *ends])
    assert ends[-1] == len(data) and lengths.max() <= fp.MOST and lengths[:-1].min() >= fp.LEAST
    assert 60 < np.median(lengths) < 200
    monkeypatch.setattr(fp, "_STRETCH", 1000)
    assert fp.cut_points(data) == ends
    assert fp.cut_points(b"") == [] and fp.cut_points(b"x") == [1]


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinorstlé") for _ in range(rng.randrange(2, 9)))
    a, b = (" ".join(word() for _ in range(1500)) for _ in range(2))
    pairs = [(a, a), (a, "shifted " + a), (a, a[: 3 * len(a) // 4] + b[: len(a) // 4]), (a, b), (a, a[: len(a) // 2]),
             (None, ""), ("", a), ("x" * 200_000, "x" * 200_000)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        fp.text_fingerprint("a").alias("a"), fp.text_fingerprint("b").alias("b"))
    same, shifted, edited, other, half, empty, one_empty, long = [
        r[0] for r in df.select(fp.fingerprint_likeness("a", "b")).collect()]
    assert same == empty == long == 1 and other == one_empty == 0
    assert shifted > 0.95 and 0.7 < edited < 0.8 and half > 0.95

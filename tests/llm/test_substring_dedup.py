"""Repeated passages against a table of all windows."""

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, n):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefgé") + rng.choice("xyz")
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 200)]
    out = []
    for _ in range(150):
        words = [word() for _ in range(rng.randrange(0, 120))]
        for _ in range(rng.randrange(0, 3)):
            at, p = rng.randrange(len(words) + 1), rng.choice(passages)
            words[at:at] = p[rng.randrange(0, 3):]
        out.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    edited = out[5].split()
    out += [" ".join(edited[:50] + ["other"] + edited[51:])] * 3
    return out + [None, "", " ", "same " * 34, "again " * 36, "again " * 500, out[0], out[0], " x " * 3, "word " * 30_000]


@pytest.mark.parametrize("max_group", [2000, 3, 0])
def test_matches_all_windows(spark, texts, max_group):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df.repartition(3), max_group=max_group).collect()}
    assert got == dict(enumerate(expected(texts, 35)))


def test_rows_without_id_and_empty_table(spark):
    long = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(None, long), (None, long), (None, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeats(df).collect()) == [(0, 0), (50, 50), (50, 50)]
    assert remove_repeats(df.limit(0)).count() == 0

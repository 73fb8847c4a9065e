"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerloom.llm.near_duplicates import grid_masks, group_near_duplicates, simhash
from ledgerloom.operators.components import connected_groups


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, near):
    """Smallest id reachable, by repeated relabelling."""
    label = dict(zip(ids, ids))
    while True:
        new = {i: min([label[i], *[label[j] for j in near[i]]]) for i in ids}
        if new == label:
            return label
        label = new


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(1, 8)))
    out = []
    for _ in range(60):
        words = [word() for _ in range(rng.randrange(1, 300))]
        out.append(" ".join(words))
        for _ in range(rng.randrange(0, 8)):  # a chain of edits
            words[rng.randrange(len(words))] = word().upper()
            out.append("\n".join(words))
    return out + [None, "", " \t", "one", "One", "É a b c d", "é a b c d", "x " * 20_000]


def test_groups_match_all_pairs(spark, texts):
    df = spark.createDataFrame([(i + 10, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in group_near_duplicates(df.repartition(4)).collect()}
    prints = {i + 10: plain_simhash(t) for i, t in enumerate(texts)}
    near = {i: [j for j, y in prints.items() if (x ^ y).bit_count() <= 4] for i, x in prints.items()}
    want = groups(list(prints), near)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert 60 < len(set(want.values())) < len(want) - 30
    assert {i for i, r in got.items() if r.first_of_group} == set(want.values())


def test_every_near_pair_shares_a_cell():
    rng = np.random.default_rng(1)
    for points in (10, 10**6, 10**10):
        masks = [m % 2**64 for m in grid_masks(points, 4)]
        for _ in range(300):
            a = int(rng.integers(0, 2**63))
            b = a
            for bit in rng.choice(64, 4, replace=False):
                b ^= 1 << int(bit)
            code = lambda x: sum((1 if (x >> i & 3) in (1, 2) else (x >> i & 3)) << i for i in range(0, 64, 2))
            assert (code(a) ^ code(b)).bit_count() <= 4 and any((code(a) ^ code(b)) & m == 0 for m in masks)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (7, "q r s t u v"), (7, "q r s t u v")], "doc_id long, text string")
    got = group_near_duplicates(df).collect()
    assert sorted((str(r.component_id), r.first_of_group) for r in got) == [("7", False), ("7", True), ("None", False), ("None", True)]
    assert group_near_duplicates(df.limit(0)).count() == 0


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 501), (501, 501), (501, 500)], "a long, b long")
    got = {r.node: r.group for r in connected_groups(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_simhash_of_empty():
    assert simhash("") == simhash(" \n") == 0

"""The manifest against a plain tree in memory."""

import hashlib
import random

from ledgerloom.llm.manifest import COLUMNS, build_manifest, check_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, place string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The root, and for each node the runs it is hashed with on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way.append((nodes[i - i % 16:i], nodes[i + 1:i - i % 16 + 16]))
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], ways


def plain_manifest(rows):
    """leaf, subroot, root and proof of every id."""
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sources[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    return {r[0]: (leaf(r), trees[s][0], root, h(*(x for before, after in way + top for x in before + after)))
            for s, top in zip(order, tops) for r, way in zip(sources[s], trees[s][1])}


def documents(rng, n, sources, ids):
    return [(i, rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice([None, "", "Ünï", "A long\ntext", str(i)]), 1, "own")
            for i in rng.sample(ids, n)]


def test_equals_a_plain_tree(spark):
    rng = random.Random(3)
    sparse = [rng.randrange(-2**63, 2**63) for _ in range(300)] + [-1, 0, 2**15 - 1, 2**15, -2**63, 2**63 - 1]
    many = [f"s{i}" for i in range(300)] + [None, "", "É", "~"]
    for rows in (documents(rng, 5000, ["one"], range(9000)), documents(rng, 306, ["a", None], sparse), documents(rng, 900, many, range(70000)),
                 documents(rng, 1, ["a"], [7]), documents(rng, 17, ["a"], range(17))):
        docs = spark.createDataFrame(rows, SCHEMA)
        want = plain_manifest(rows)
        got = {r.doc_id: r for r in check_documents(docs, build_manifest(docs)).collect()}
        assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
        assert all(r.verified and r.folded_root == r.root and r.place == "own" for r in got.values())


def test_changes_are_found(spark):
    rng = random.Random(4)
    rows = documents(rng, 500, ["a", "b"], range(900))
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [(*r[:4], "other", *r[5:]) if i % 3 == 0 else r for i, r in enumerate(rows)]
    extra = [(None, "a", None, 1, "x", 1, "own"), (5000, "a", None, 1, "x", 1, "own"), (rows[1][0], "c", None, 1, "x", 1, "own")]
    got = check_documents(spark.createDataFrame(changed + extra, SCHEMA), manifest, keep=["doc_id", "text"]).collect()
    assert sorted(r.text for r in got if not r.verified) == ["other"] * 167 + ["x"] * 3
    assert [r.folded_root for r in got if r.text == "x"] == [None] * 3
    assert all(r.folded_root != r.root for r in got if r.text == "other")


def test_repeated_rows_and_empty_table(spark):
    one, other = (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y")
    docs = spark.createDataFrame([one, one, other, (2, "a", None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    got = check_documents(docs, build_manifest(docs)).collect()
    first = min((one, other), key=leaf)
    assert sorted(r.text for r in got if r.verified and r.doc_id == 1) == sorted(r.text for r in got if r.text == first[4])
    none = docs.limit(0)
    assert check_documents(none, build_manifest(none)).count() == 0
    assert not check_documents(docs, build_manifest(none)).where("verified").count()
    assert COLUMNS[0] == "doc_id"

"""Held-out accuracy of the quality model on made-up texts, and odd input."""

import random
import zlib

import pytest

from ledgerloom.llm.quality_model import score_quality


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeinorstl") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(20, 300))]
        good = rng.random() < 0.8
        if not good:  # made-up junk: capitals, separators or one word again and again
            kind = rng.randrange(3)
            words = [[w.upper() + "!!" for w in words], [w + " |" for w in words], [words[0]] * len(words)][kind]
        rows.append((i, " ".join(words) + ".", "own"))
        labels.append((i, int(good)))
    rows += [(5000, None, None), (5001, "", None), (None, rows[0][1], None), (5002, "x" * 100_000, None), (5003, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels + [(77, None), (99999, 1)], "doc_id long, quality int")
    return docs, dict(labels), score_quality(docs, known).collect()


def test_held_out_accuracy(scored):
    _, labels, got = scored
    held = [r for r in got if r.held_out and r.doc_id in labels]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == labels[r.doc_id] for r in held) / len(held) > 0.95


def test_odd_rows_are_scored(scored):
    _, _, got = scored
    by = {r.doc_id: r for r in got}
    assert len(got) == 905 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert by[5000].score == by[5001].score and by[5002].score == by[5003].score and by[None].score == by[0].score


def test_without_labels_or_rows(spark, scored):
    docs, _, _ = scored
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs.limit(0), none).count() == 0
    assert len({r.predicted for r in score_quality(docs.limit(20), none).collect()}) == 1


def test_top_word_counts_all_words():
    from ledgerloom.llm.quality_model import FEATURES, text_features

    assert text_features("a b c x d x e x f g")[FEATURES.index("top_word")] == 0.3


def test_every_labelled_document_is_in_a_pair(spark):
    from ledgerloom.llm.quality_model import preference_pairs

    train = spark.range(25_000).selectExpr("id", "array(double(id)) features", "int(id % 5 > 0) label")
    pairs = preference_pairs(train, 20_000, 5_000).selectExpr("good[0] good", "bad[0] bad")
    assert pairs.select("good").distinct().count() == 20_000 and pairs.select("bad").distinct().count() == 5_000
    assert pairs.distinct().count() == pairs.count() >= 100_000 and pairs.where("good % 5 = 0 or bad % 5 > 0").count() == 0

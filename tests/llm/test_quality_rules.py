"""Quality rules against a plain Python count, and on odd input."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import judge_quality, jensen_shannon

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def counts(text):
    """The counts by definition, one window at a time."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), failed)


def prose(rng, n):
    """Made-up English-like text."""
    stems = [a + b for a in "bcdfglmnprst" for b in ("an", "er", "ion", "able", "ot", "im")]
    common = ["the", "of", "and", "to", "a", "in"]
    words = [rng.choice(common) if rng.random() < 0.4 else rng.choice(stems) + rng.choice(stems) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 12]).capitalize() for i in range(0, n, 12)) + "."


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(60, 400)) for _ in range(40)]
    texts += [prose(rng, 200).upper().replace(" ", "!! "), " | ".join(prose(rng, 150).split()), prose(rng, 300)]
    texts += [None, "", " \t\n", "a b a b a b", "same line\nsame line\n\nsame line \n x", "w " * 5000,
              "é ü #1\x0b\x0c\r|", texts[0], texts[0]]
    rows = [(i, t, "en", "s", "own") for i, t in enumerate(texts)] + [(None, texts[1], None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    return rows, judge_quality(df).collect()


def test_counts_match_definition(judged):
    rows, got = judged
    key = lambda r: (r[0] is None, r[0])
    for row, out in zip(sorted(rows, key=key), sorted(got, key=lambda r: (r.doc_id is None, r.doc_id))):
        assert (out.n_words, out.word_chars, out.n_symbols, out.n_dup_lines, out.n_repeat_words, out.base_failed) == counts(row[1])


def test_clean_text_stays_and_junk_goes(judged):
    _, got = judged
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in [*range(40), 42])
    assert not kept[40] and not kept[41]


def test_columns_and_clash(judged):
    _, got = judged
    names = list(got[0].asDict())
    assert names[:3] == ["doc_id", "text", "lang"] and names.count("kept") == 1
    assert {type(r.kept) for r in got} == {bool}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_distance_bounds(spark):
    df = spark.sql("select array(0.5D, 0.5D, 0D) p, array(0D, 0D, 1D) q")
    assert df.select(jensen_shannon(F.col("p"), F.col("p"))).first()[0] == 0
    assert abs(df.select(jensen_shannon(F.col("p"), F.col("q"))).first()[0] - 1) < 1e-12

"""Packed sequences against whole encoding, and their limits."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.packing import Limits, Packer, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  ", "a  b", "a   b \n c", "x \ny", "x\n  y \t z ", "it's  <|endoftext|> here", "é ü 東京 12,5%", "w " * 9000]


def texts(n=150):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(1, 9)))
    return ODD + [rng.choice([" ", "\n", " \n "]).join(word() for _ in range(rng.randrange(1, 900))) for _ in range(n)]


def test_pieces_hold_every_token_once(spark):
    tokenizer, rows = Tokenizer.from_file(PATH), list(enumerate(texts()))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("own"))
    got = pack_documents(df.repartition(3), PATH).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()] == want
        assert all(r.doc_tokens == len(want) and r.length == len(r.ids) // 4 for r in own)
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own]])[:-1])
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0, *[r.length for r in own]])[:-1])
        n = sum(r.length for r in own)
        assert n <= 2048
        total, padding = total + n, padding + (0 if n & (n - 1) == 0 else 2048 - n)
    assert padding < 0.04 * total


def test_all_limits_hold():
    rng, limits = random.Random(1), Limits(tokens=100, segments=4, loss_tokens=60, smallest_cut=5)
    packer, pieces, examples = Packer(limits, window=20), [], []
    for i in range(500):
        n = rng.randrange(1, 250)
        examples.append((n, rng.randrange(0, n)))
        pieces += packer.add(i, np.arange(n, dtype="<u4").tobytes(), examples[-1][1])
    pieces += packer.finish()
    assert sum(p[2] for p in pieces) == sum(n for n, _ in examples)
    sequences = defaultdict(lambda: [0, 0, 0])
    for i, start, length, sequence, offset, _ in pieces:
        s = sequences[sequence]
        assert offset == s[0]
        s[0], s[1] = s[0] + length, s[1] + 1
        s[2] += sum(j >= examples[i][1] for j in range(start, start + length))
    assert all(a <= 100 and b <= 4 and c <= 60 for a, b, c in sequences.values())


def test_prompts_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "answer", "question ")] * 3, "doc_id long, text string, prompt string")
    got = pack_documents(df, PATH, prompt_col="prompt").collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got) and {r.doc_id for r in got} == {None}
    assert sum(r.length for r in got) == 3 * got[0].doc_tokens
    assert pack_documents(df.limit(0), PATH).count() == 0


def test_very_long_white_space(spark):
    """Packed like any other text, with the ids of the tokenizers library."""
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(1, " " * 2_000_000), (2, "a" + "\n" * 2_000_000 + "b"), (3, " \t" * 500_000)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(1), PATH).orderBy("doc_id", "start").collect()
    for i, text in rows:
        ids = [x for r in got if r.doc_id == i for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]

"""Substring de-duplication: passages of the corpus that occur more than once.

A passage repeats if two suffixes, the texts from one word on, start with the same ``min_words``
words.  Such suffixes are brought together and compared in parts:

1. Each window of ``min_words`` words has an anchor: the phrase of a few words in it with
   the smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so the suffixes around an anchor travel together as one stretch of text.
2. A suffix whose anchor occurs once in the corpus cannot repeat and is left out.
3. Suffixes are grouped by anchor.  Where too many share one, they are grouped by their whole
   window instead.
4. In each group the suffixes are sorted.  Neighbours that start with the same window repeat.

Runs of repeated windows are the maximal repeats.  Groups are read as a sorted stream in
pieces of bounded size, whatever the number of copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.frames import packed, text_or_empty, unpacked, written
from ledgerloom.sources.tables import read_table

MIN_WORDS = 35

#: Words of an anchor phrase.
ANCHOR_WORDS = 8

#: An anchor with more occurrences than this is too short a prefix for one group.
MAX_GROUP = 2000

#: Suffixes that one tree holds before the next one is begun.
_TREE_SUFFIXES = 60_000

#: The lowest bits of a ranked phrase are its position in the text.
_PLACE = np.uint64((1 << 28) - 1)


@cache
def _powers(n: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, j + 1, 2**64) for j in range(n)], np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit number per word."""
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` words, by its first word's place."""
    out = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for j, p in enumerate(_powers(length)):
        out += words[j : j + len(out)] * p
    return out


def anchors(words: np.ndarray, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows: phrase, first window and last window of each."""
    phrases = sequence_hashes(words, anchor_words)
    span = min_words - anchor_words + 1
    if len(words) < min_words:
        return (np.zeros(0, np.uint64),) * 3
    low = (phrases & ~_PLACE) | np.arange(len(phrases), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = span - width
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    place = (low & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return phrases[place[first]], first, last


def _phrases(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Every anchor phrase of every text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                phrases = anchors(word_hashes(text), min_words, anchor_words)[0]
                keys.append(np.full(len(phrases), key, np.int64))
                found.append(phrases.view(np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(found))], ["key", "phrase"])

    return docs.select("key", "text").mapInArrow(find, "key long, phrase long")


def _stretches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """The suffixes whose anchors occur more than once, by prefix.  A short prefix has the
    stretch of text around the anchor (32 bits a word), a whole one a single suffix."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
        names = ["prefix", "whole", "key", "start", "words"]
        for batch in batches:
            rows: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("key", "text", "short", "long")]
            for key, text, short, long in zip(*columns):
                words = word_hashes(text)
                codes = (words >> np.uint64(32)).astype("<u4").tobytes()
                phrases, first, last = anchors(words, min_words, anchor_words)
                phrases = phrases.view(np.int64)
                for i in np.flatnonzero(np.isin(phrases, short or [])).tolist():
                    a, b = int(first[i]), int(last[i]) + min_words
                    rows.append((int(phrases[i]), False, key, a, codes[4 * a : 4 * b]))
                if long:
                    windows = sequence_hashes(words, min_words).view(np.int64)
                    for i in np.flatnonzero(np.isin(phrases, long)).tolist():
                        rows.extend((int(windows[a]), True, key, a, None) for a in range(int(first[i]), int(last[i]) + 1))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("key", "text", "short", "long").mapInArrow(cut, "prefix long, whole boolean, key long, start long, words binary")


def deep_suffixes(stretches: Sequence[bytes], min_words: int) -> list[np.ndarray]:
    """Per stretch, which of its suffixes share their first ``min_words`` words with another."""
    counts = [len(s) // 4 - min_words + 1 for s in stretches]
    text = np.frombuffer(b"".join(stretches), "<u4")
    begins = np.cumsum([0, *[len(s) // 4 for s in stretches[:-1]]])
    at = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, counts)])
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, min_words)[at]).view(f"S{4 * min_words}").ravel()
    order = np.argsort(suffixes)
    joined = suffixes[order[1:]] == suffixes[order[:-1]]
    deep = np.zeros(len(at), bool)
    deep[order[1:][joined]] = deep[order[:-1][joined]] = True
    return np.split(deep, np.cumsum(counts)[:-1])


def _repeats(stretches: DataFrame, min_words: int) -> DataFrame:
    """The repeated spans of each text: ``start`` and ``until`` in words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # stretches whose prefix may go on
        last = None  # the last suffix with a whole prefix: prefix, key, start, repeated

        def spans(rows: list[tuple]) -> list[tuple]:
            out = []
            for (_, key, start, _), deep in zip(rows, deep_suffixes([r[3] for r in rows], min_words)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], deep, [False]]))).tolist()
                out.extend((key, start + a, start + b - 1 + min_words) for a, b in zip(edges[::2], edges[1::2]))
            return out

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "start", "until"])

        for rows in batches:
            found: list[tuple] = []
            for prefix, whole, key, start, words in zip(*(rows.column(c).to_pylist() for c in ("prefix", "whole", "key", "start", "words"))):
                if whole:
                    same = last is not None and last[0] == prefix
                    if last and (same or last[3]):
                        found.append((last[1], last[2], last[2] + min_words))
                    last = (prefix, key, start, same)
                    continue
                if len(waiting) > _TREE_SUFFIXES // 15 and waiting[-1][0] != prefix:
                    found.extend(spans(waiting))
                    waiting = []
                waiting.append((prefix, key, start, words))
            if found:
                yield batch(found)
        found = spans(waiting) if waiting else []
        if last and last[3]:
            found.append((last[1], last[2], last[2] + min_words))
        if found:
            yield batch(found)

    ordered = stretches.repartition("prefix").sortWithinPartitions("whole", "prefix")
    return ordered.mapInArrow(find, "key long, start long, until long")


def _without_spans(rows: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` by the ``spans`` of each text."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words, out, at = text.encode("utf-8", "surrogatepass").split(), [], 0
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    out += words[at : s["start"]]
                    at = max(at, s["until"])
                out += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(out))
                kept.append(b" ".join(out).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)],
                                             ["row", "n_words", "n_removed", "kept_text"])

    schema = StructType([rows.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return rows.select("row", "text", "spans").mapInArrow(remove, schema)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS, max_group: int = MAX_GROUP,
                   text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the text's words, joined by one
    space, without those in a passage of ``min_words`` words that starts anywhere else too,
    in the same text or another one.  ``keep`` names the input columns to return, by
    default all.

    - Passages are judged on the input: every occurrence goes, the first one too.
    - A NULL text has no words.  Texts shorter than ``min_words`` lose nothing.
    - A repeated row is another occurrence of its text, so all of a long text goes.
    - An empty table gives an empty result.
    - Input columns keep their names and values; one that is called like an
      added column gives way to it."""
    rows = packed(docs, keep, text=text_or_empty(text_col)).withColumn("key", F.xxhash64("text"))
    phrases = written(_phrases(rows, min_words, anchor_words), "anchor-phrases")
    often = phrases.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1")
    marked = phrases.join(often, "phrase").select("key", "phrase", (F.col("n") > max_group).alias("many")).distinct()
    marked = written(marked.groupBy("key").agg(
        F.collect_list(F.when(~F.col("many"), F.col("phrase"))).alias("short"),
        F.collect_list(F.when(F.col("many"), F.col("phrase"))).alias("long")).withColumnRenamed("key", "_key"), "repeated-phrases")
    suffixes = _stretches(rows.join(marked, F.col("key") == F.col("_key")), min_words, anchor_words)
    spans = _repeats(suffixes, min_words).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "until")).alias("spans"))
    spans = written(spans.withColumnRenamed("key", "_key"), "repeated-spans")
    out = _without_spans(rows.join(spans, F.col("key") == F.col("_key"), "left"))
    return unpacked(out, "n_words", "n_removed", "kept_text")


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is kept."""
    kept = remove_repeats(read_table(spark, root, "documents"), keep=["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Packing of documents into training sequences as vector bin packing.

A sequence has room for so many tokens, so many segments and so many loss-bearing
tokens at once.  The next document for it is the one whose vector of needs has the largest
dot product with the room left, among those that fit: it fills what the sequence has
most of.  When none fits, one is cut so that the sequence ends full.

Each task packs the documents that it reads, from a window of waiting ones, so nothing is
shuffled and memory stays bounded.  What is left at its end is cut into lengths that are
powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import text_or_empty
from ledgerloom.sources.tables import read_table

_ID_BITS = 33


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    #: Gaps below this are padded rather than filled with a scrap of a document.
    smallest_cut: int = 8


#: How byte-level tokenizers split a text before they join bytes to tokens.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The sign that stands for each byte in byte-level vocabularies: visible Latin-1 signs
    for themselves, the other bytes in order from code point 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


#: White space this long overflows the stack of tiktoken's pattern matcher.
LONG_SPACE = re.compile(r"\s{50000}")


class Encoder:
    """Token ids of texts by a tokenizer file, as little-endian unsigned 32-bit numbers.

    Byte-level vocabularies whose ids follow the order of their merges, the usual kind,
    run in tiktoken, which gives the same ids several times faster.  All others run in
    tokenizers, and so do texts with very long white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special: list[str] = []
        self._ranked = self._by_rank(json.loads(self._tokenizer.to_str()))

    def _by_rank(self, parts: dict) -> tiktoken.Encoding | None:
        split, model, added = parts.get("pre_tokenizer") or {}, parts["model"], parts.get("added_tokens") or []
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model.get("type") != "BPE" or not plain or parts.get("normalizer") or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            return None
        alphabet, special = byte_alphabet(), {t["content"]: t["id"] for t in added}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if any(model["vocab"].get(t) != 256 + i for i, t in enumerate(merged)):
            return None
        ranks = {bytes(alphabet[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        self._special = list(special)
        return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        if not self._ranked or (len(text) >= 50_000 and LONG_SPACE.search(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif any(s in text for s in self._special):
            ids = self._ranked.encode(text, allowed_special="all")
        else:
            ids = self._ranked.encode_ordinary(text)
        return np.array(array("I", ids), "<u4").tobytes()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)


class Packer:
    """Places waiting examples into one sequence after another.

    A piece is (example, start, length, sequence, offset, ids)."""

    def __init__(self, limits: Limits, first_sequence: int = 0, window: int = 512):
        self.limits, self.window, self.sequence = limits, window, first_sequence
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[list] = []  # example, ids, start, tokens without loss
        self.needs = np.zeros((0, 3))  # tokens, segments and loss tokens of each
        self.ending = False
        self._open()

    def _open(self) -> None:
        """Start a sequence.  At the end it is as long as the largest power of two that
        the waiting tokens fill."""
        self.used, self.room = 0, self.full.copy()
        left = int(self.needs[:, 0].sum())
        if self.ending and 0 < left < self.limits.tokens:
            self.room[0] = 1 << (left.bit_length() - 1)

    def _close(self) -> None:
        self.sequence += 1
        self._open()

    def add(self, example: object, ids: bytes, without_loss: int = 0) -> Iterator[tuple]:
        """Take an example; yields the pieces that are placed to keep the window."""
        n = len(ids) // 4
        self.waiting.append([example, ids, 0, without_loss])
        self.needs = np.vstack([self.needs, [n, 1, n - without_loss]])
        while len(self.waiting) >= self.window:
            yield self._place()

    def finish(self) -> Iterator[tuple]:
        """Place all that is waiting."""
        self.ending = True
        total = self.used + int(self.needs[:, 0].sum())
        if self.used and total < self.limits.tokens and (size := 1 << (total.bit_length() - 1)) > self.used:
            self.room[0] = size - self.used
        while self.waiting:
            yield self._place()

    def _place(self) -> tuple:
        while True:
            fits = (self.needs <= self.room).all(axis=1)
            if fits.any():
                match = (self.needs / self.full) @ (self.room / self.full)
                k = int(np.argmax(np.where(fits, match, -1.0)))
                return self._put(k, int(self.needs[k, 0]))
            # None fits: cut the longest, unless that would leave a scrap.
            k = int(np.argmax(self.needs[:, 0]))
            _, ids, start, free = self.waiting[k]
            length = int(min(self.room[0], len(ids) // 4 - start, max(free - start, 0) + self.room[2])) if self.room[1] else 0
            if length and (not self.used or self.ending or length >= self.limits.smallest_cut):
                return self._put(k, length)
            self._close()

    def _put(self, k: int, length: int) -> tuple:
        example, ids, start, free = self.waiting[k]
        piece = (example, start, length, self.sequence, self.used, ids[4 * start : 4 * (start + length)])
        loss = length - min(max(free - start, 0), length)
        self.room -= [length, 1, loss]
        self.used += length
        if start + length < len(ids) // 4:
            self.waiting[k][2] += length
            self.needs[k] -= [length, 0, loss]
        else:
            self.waiting[k] = self.waiting[-1]
            self.waiting.pop()
            self.needs[k] = self.needs[-1]
            self.needs = self.needs[:-1]
        if not self.room[0]:
            self._close()
        return piece


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """The pieces of all documents and their places in the training sequences.

    One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``doc_tokens`` (the document's tokens with ``end_id``, which closes it),
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned
    32-bit numbers).  ``tokenizer`` is the path of a tokenizer file that every executor has.
    ``prompt_col`` names a text that comes first and bears no loss, for instruction data.

    - A NULL or empty text is a document of ``end_id`` alone.
    - Rows are packed one by one, also if they repeat or share an id or have none.
    - An empty table gives no pieces.  Other columns are not returned."""
    prompt = text_or_empty(prompt_col) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("example"), prompt.alias("prompt"), text_or_empty(text_col).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << _ID_BITS)
        kind = None

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            example, start, length, sequence, offset, ids = zip(*pieces)
            names = ["example", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            numbers = [pa.array(x, pa.int64()) for x in (start, length, [n for _, n in example], sequence, offset)]
            return pa.RecordBatch.from_arrays([pa.array([x for x, _ in example], kind), *numbers, pa.array(ids, pa.binary())], names)

        pieces: list[tuple] = []
        for rows in batches:
            kind = rows.schema.field("example").type
            for example, prompt, text in zip(*(c.to_pylist() for c in rows.columns)):
                head = encode(prompt) if prompt else b""
                ids = head + encode(text) + end
                pieces.extend(packer.add((example, len(ids) // 4), ids, len(head) // 4))
                if len(pieces) >= 2000:
                    yield batch(pieces)
                    pieces = []
        pieces.extend(packer.finish())
        if pieces:
            yield batch(pieces)

    kind = rows.schema["example"].dataType.simpleString()
    out = rows.mapInArrow(pack, f"example {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return out.withColumnRenamed("example", id_col)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the packed documents, its ids as a checksum."""
    return packed_digest(read_table(spark, root, "documents"))


def packed_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of their ids.  The tokenizer defaults to the
    byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

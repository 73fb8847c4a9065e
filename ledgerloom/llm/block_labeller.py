"""A bidirectional LSTM that tells a page's main text from what stands around it.

It reads all blocks of a page in order.  A block is a vector of its tag path (the tags and class names
around it, hashed), its words (hashed) and its shape.  One layer reads from the top and one from the
bottom, so each block is judged with the whole page in view.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from ledgerloom.llm.page_layouts import MARK, made_up_pages

PATH_BITS, WORD_BINS, SHAPES = 256, 64, 5

#: Units of each direction.
UNITS = 24

#: Blocks that are read before the next ones are turned into vectors.
STRETCH = 1024


class Block(NamedTuple):
    """A text without tags; ``path`` has a bit for each hashed name around it, ``linked`` is the share of
    characters in links."""

    text: str
    path: int
    linked: float


def path_bit(name: str) -> int:
    """The bit that stands for a tag or class name."""
    return 1 << crc32(name.encode()) % PATH_BITS


def block_vectors(blocks: Sequence[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different paths of the blocks, which of them each block has, and its words and shape."""
    paths = {p: i for i, p in enumerate(dict.fromkeys(b.path for b in blocks))}
    bits = np.frombuffer(b"".join(p.to_bytes(PATH_BITS // 8, "little") for p in paths), np.uint8).reshape(-1, PATH_BITS // 8)
    which = np.array([paths[b.path] for b in blocks])
    words = [b.text.lower().encode("utf-8", "replace").split() for b in blocks]
    sizes = np.array([len(w) for w in words])
    bins = np.fromiter((crc32(w) % WORD_BINS for block in words for w in block), np.int64, sizes.sum())
    counts = np.bincount(np.repeat(np.arange(len(blocks)), sizes) * WORD_BINS + bins, minlength=len(blocks) * WORD_BINS)
    # A word says less when it stands alone.
    words = counts.reshape(-1, WORD_BINS) / (sizes[:, None] + 3)
    shape = [[len(b.text) ** 0.25 / 4, b.linked, n**0.25 / 3, b.text[-1:] in ".!?", b.text[:1].isupper()] for b, n in zip(blocks, sizes)]
    return np.unpackbits(bits, axis=1).astype(np.float32), which, np.concatenate([words, np.array(shape)], 1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Reader:
    """One direction of the network.  ``real`` is 1 where a page has a block and 0 after its end."""

    def __init__(self, rng: np.random.Generator):
        start = lambda *shape: (rng.standard_normal(shape) * (0.5 / shape[0] ** 0.5)).astype(np.float32)
        self.weights = [start(PATH_BITS + WORD_BINS + SHAPES, 4 * UNITS), start(UNITS, 4 * UNITS), np.zeros(4 * UNITS, np.float32), start(UNITS)]
        self.weights[2][UNITS:2 * UNITS] = 1  # remember at first

    def gates(self, paths: np.ndarray, which: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """What the vectors of blocks bring to the gates.  Blocks with the same path share that part."""
        inward, _, bias, _ = self.weights
        return (paths @ inward[:PATH_BITS])[which] + rest @ inward[PATH_BITS:] + bias

    def read(self, gates: np.ndarray, real: np.ndarray, state: tuple | None = None, notes: list | None = None) -> tuple[np.ndarray, tuple]:
        """What each block adds to its score (time, pages), and the state after the last one."""
        _, around, _, out = self.weights
        h, c = state or (np.zeros((gates.shape[1], UNITS), np.float32),) * 2
        scores = np.zeros(gates.shape[:2], np.float32)
        for t in range(len(gates)):
            a = gates[t] + h @ around
            i, f, o = np.split(_sigmoid(a[:, :3 * UNITS]), 3, axis=1)
            g, m = np.tanh(a[:, 3 * UNITS:]), real[t][:, None]
            if notes is not None:
                notes.append((h, c, i, f, o, g))
            c = m * (f * c + i * g)
            h = m * o * np.tanh(c)
            scores[t] = h @ out
        return scores, (h, c)

    def slopes(self, x: np.ndarray, real: np.ndarray, notes: list, error: np.ndarray) -> list[np.ndarray]:
        """The gradient of the loss for each weight, given that for each score."""
        _, around, _, out = self.weights
        d_gates = np.zeros((*x.shape[:2], 4 * UNITS), np.float32)
        d_around, d_out = np.zeros_like(around), np.zeros_like(out)
        d_h, d_c = (np.zeros((x.shape[1], UNITS), np.float32) for _ in range(2))
        for t in reversed(range(len(x))):
            (h, c, i, f, o, g), m = notes[t], real[t][:, None]
            new = m * (f * c + i * g)
            bent = np.tanh(new)
            d_out += (m * o * bent).T @ error[t]
            d_h = (d_h + error[t][:, None] * out) * m
            d_c = (d_c + d_h * o * (1 - bent**2)) * m
            d_gates[t] = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * bent * o * (1 - o), d_c * i * (1 - g**2)], 1)
            d_around += h.T @ d_gates[t]
            d_h, d_c = d_gates[t] @ around.T, d_c * f
        flat = d_gates.reshape(-1, 4 * UNITS)
        return [x.reshape(len(flat), -1).T @ flat, d_around, flat.sum(0), d_out]


class Labeller:
    """Two readers, one for each direction."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.down, self.up, self.bias = Reader(rng), Reader(rng), np.zeros(1, np.float32)

    def fit(self, pages: Iterable[tuple[Sequence[Block], Sequence[bool]]], rounds: int = 6, batch: int = 32, rate: float = 0.015, seed: int = 0) -> Labeller:
        """Learn from pages and whether each of their blocks is main text (Adam, logistic loss)."""
        whole = lambda paths, which, rest: np.concatenate([paths[which], rest], 1)
        pages = sorted(((whole(*block_vectors(b)), np.array(y, np.float32)) for b, y in pages if b), key=lambda p: len(p[1]))
        batches = []
        for at in range(0, len(pages), batch):
            some = pages[at:at + batch]
            x = np.zeros((len(some[-1][1]), len(some), some[0][0].shape[1]), np.float32)
            y, real = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
            for k, (vectors, labels) in enumerate(some):
                x[:len(labels), k], y[:len(labels), k], real[:len(labels), k] = vectors, labels, 1
            batches.append((x, y, real))
        weights = [*self.down.weights, *self.up.weights, self.bias]
        mean, square, step, rng = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0, np.random.default_rng(seed)
        for turn in range(rounds):
            for k in rng.permutation(len(batches)):
                x, y, real = batches[k]
                down, up = [], []
                first, last = (x @ r.weights[0] + r.weights[2] for r in (self.down, self.up))
                score = self.down.read(first, real, notes=down)[0] + self.up.read(last[::-1], real[::-1], notes=up)[0][::-1] + self.bias
                error = (_sigmoid(score) - y) * real / real.sum()
                slopes = [*self.down.slopes(x, real, down, error), *self.up.slopes(x[::-1], real[::-1], up, error[::-1]), error.sum(keepdims=True)[0]]
                step += 1
                for w, d, m, s in zip(weights, slopes, mean, square):
                    m += 0.1 * (d - m)
                    s += 0.01 * (d * d - s)
                    w -= rate * (1 - turn / rounds) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def main_text(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text.  Pages of any length are read in
        stretches, each with the state that the one before left."""
        longest = max(map(len, pages), default=0)
        scores = np.full((len(pages), longest), self.bias[0], np.float32)
        starts, vectors = range(0, longest, STRETCH), None
        for reader, order in ((self.down, 1), (self.up, -1)):
            state = None
            for start in starts[::order]:
                cut = [p[start:start + STRETCH] for p in pages]
                real = np.arange(max(map(len, cut)))[:, None] < np.array([len(c) for c in cut])
                gates = np.zeros((*real.shape, 4 * UNITS), np.float32)
                if vectors is None or len(starts) > 1:  # one stretch serves both directions
                    vectors = block_vectors([b for c in cut for b in c])
                gates.transpose(1, 0, 2)[real.T] = reader.gates(*vectors)
                real = real.astype(np.float32)
                found, state = reader.read(gates[::order], real[::order], state)
                scores[:, start:start + len(real)] += found[::order].T
        return [s[:len(p)] > 0 for s, p in zip(scores, pages)]


@cache
def trained_labeller(pages: int = 2000, seed: int = 1) -> Labeller:
    """A labeller that has learned from so many made-up pages; one per process."""
    from ledgerloom.llm.main_text import page_blocks

    examples = []
    for html in made_up_pages(pages, seed):
        blocks = page_blocks(html)
        examples.append(([b._replace(text=b.text.replace(MARK, "")) for b in blocks], [MARK in b.text for b in blocks]))
    return Labeller(seed).fit(examples)

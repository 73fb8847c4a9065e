"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last bytes decides where a text is cut, so an edit moves
only the cuts around it.  Cutting is normalised: up to the usual chunk length a stricter
mask applies, beyond it a looser one, which keeps most chunks near that length.  The
fingerprint is the set of chunk digests with the number of bytes that each stands for, and
two fingerprints are as alike as the bytes they share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Chunk lengths in bytes: least, usual and most.
LEAST, USUAL, MOST = 32, 96, 384

#: Bits of the gear hash that must be zero for a cut, before and after the usual length.
STRICT_BITS, LOOSE_BITS = 8, 5

#: One random number per byte value, the same in every run.
GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest()[:8] for i in range(256)), "<u8")

#: Texts are hashed in stretches of this many bytes, so that long ones need no more memory.
_STRETCH = 1 << 20


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the sum over the last 64 bytes of their numbers, each
    shifted left by its distance."""
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16, 32):
        # h then covers twice as many bytes.
        h[step:] = h[step:] + (h[:-step] << np.uint64(step))
    return h


def cut_points(data: bytes) -> list[int]:
    """Where chunks end."""
    found: list[np.ndarray] = []
    loose_mask = np.uint64(((1 << LOOSE_BITS) - 1) << (64 - LOOSE_BITS))
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, len(data), _STRETCH):
        before = min(at, 64)
        h = gear_hashes(raw[at - before : at + _STRETCH])[before:]
        loose = np.flatnonzero((h & loose_mask) == 0)
        strict = (h[loose] >> np.uint64(64 - STRICT_BITS)) == 0
        found.append(np.stack([loose + at + 1, strict], 1))
    ends, n, start, k = [], len(data), 0, 0
    candidates = np.concatenate(found).tolist() if found else []
    while n - start > LEAST:
        end = min(start + MOST, n)
        while k < len(candidates) and candidates[k][0] < start + LEAST:
            k += 1
        j = k
        while j < len(candidates) and candidates[j][0] <= end:
            place, strict = candidates[j]
            if strict or place >= start + USUAL:
                end = place
                break
            j += 1
        ends.append(end)
        start, k = end, j
    if start < n:
        ends.append(n)
    return ends


def chunk_weights(text: str) -> dict[str, int]:
    """Digest of each distinct chunk, and the bytes of the text that it covers."""
    data, start, weights = text.encode("utf-8", "surrogatepass"), 0, {}
    for end in cut_points(data):
        digest = xxhash.xxh64_hexdigest(data[start:end])[:12]
        weights[digest] = weights.get(digest, 0) + end - start
        start = end
    return weights


def fingerprint_text(weights: dict[str, int]) -> str:
    """The fingerprint as a text: ``digest:bytes`` in order of the digests."""
    return " ".join(f"{d}:{n}" for d, n in sorted(weights.items()))


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """The larger containment: shared bytes over the bytes of the shorter text.  Two empty
    texts are alike, an empty and another one are not."""
    if not a or not b:
        return float(not a and not b)
    shared = sum(min(n, b[d]) for d, n in a.items() if d in b)
    return shared / min(sum(a.values()), sum(b.values()))


def from_text(fingerprint: str) -> dict[str, int]:
    """The chunk weights of a fingerprint."""
    return {d: int(n) for d, _, n in (x.partition(":") for x in fingerprint.split(" ") if x)}


@F.pandas_udf(StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of each text.  NULL counts as empty, and an empty
    text has an empty fingerprint.  Equal texts have equal fingerprints."""
    return pd.Series([fingerprint_text(chunk_weights(t or "")) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: how much two fingerprints have in common, from 0 to 1 (see
    :func:`likeness`).  NULL counts as the fingerprint of an empty text."""
    return pd.Series([likeness(from_text(x or ""), from_text(y or "")) for x, y in zip(a, b)], dtype=float)

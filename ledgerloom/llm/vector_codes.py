"""Vector compression: each part of a vector becomes the number of the nearest entry of a codebook.

Vectors are turned into whole numbers, so every machine finds the same nearest entry.  The codebooks
start with the first vectors and are improved in rounds, each of which moves an entry to the mean of
the parts assigned to it.

The nearest entry is searched with a geometric near-neighbour access tree (GNAT).  A node has
some entries as split points; the others belong to the nearest of them.  For each split point the
node knows how near and how far the entries of each group are.  If a part's distance to a split point
puts a whole group farther away than the best entry so far, the group is skipped.  Rounding never
skips a group that could hold an equally near entry, and ties are decided by the exact squares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.frames import packed, unpacked, written
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 1024

#: Components from here on are not coded: sums of their squares would not fit into 64 bits.
LARGEST = 1 << 17

#: Split points of a node.
SPLITS = 12

#: Relative error that roots and differences of distances may have.
_SLACK = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``, as 64-bit integers."""
    size = lambda x: int(np.abs(x).max(initial=0))
    if (size(a) + size(b)) ** 2 * a.shape[1] < 1 << 52:
        # Floating-point products of such whole numbers are exact, and much faster.
        a, b = a.astype(float), b.astype(float)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


class SplitTree:
    """A GNAT over the rows of ``entries``; ``numbers`` are their places in the codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        if len(entries) <= 2 * SPLITS:
            chosen = np.arange(len(entries))
        else:
            # Each split point is the entry farthest from those before it.
            chosen, nearest = [0], squared_distances(entries, entries[:1])[:, 0]
            while len(chosen) < SPLITS and nearest.max():
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
            if not nearest.max():
                # No more than a few different entries: the first of each is enough.
                chosen = [int(np.flatnonzero((entries == entries[c]).all(1))[0]) for c in chosen]
                entries, numbers = entries[chosen], numbers[chosen]
                chosen = np.arange(len(chosen))
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        self.groups: list[tuple[int, SplitTree, np.ndarray, np.ndarray]] = []
        if len(rest):
            squares = squared_distances(entries[rest], self.points)
            owner, far = squares.argmin(1), np.sqrt(squares)
            for k in np.unique(owner):
                mine = far[owner == k]
                self.groups.append((int(k), SplitTree(entries[rest[owner == k]], numbers[rest[owner == k]]),
                                    mine.min(0) * (1 - _SLACK), mine.max(0) * (1 + _SLACK)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, the lowest at a tie, and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        squares = squared_distances(queries[rows], self.points)
        least = squares.min(1)
        first = np.where(squares == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < number[rows]))
        best[rows[better]], number[rows[better]] = least[better], first[better]
        if not self.groups:
            return
        far, home = np.sqrt(squares), squares.argmin(1)
        # The group of the nearest split point comes first: it is the likeliest to bring the limit down.
        for at_home in (True, False):
            for k, group, low, high in self.groups:
                mine = np.flatnonzero((home == k) == at_home)
                limit = np.sqrt(best[rows[mine]])[:, None]
                near, slack = far[mine], _SLACK * (far[mine] + limit)
                possible = ((near - limit - slack <= high) & (near + limit + slack >= low)).all(1)
                if possible.any():
                    group._search(queries, rows[mine[possible]], best, number)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_number_vectors(df: DataFrame, vector_col: str, parts: int, keep: Sequence[str] | None, id_col: str) -> DataFrame:
    """``row``, ``id``, the ``size`` of the vector and its components as whole numbers (``vector``), filled up with
    zeros to equal parts."""
    rows = packed(df, keep, id=id_col, vector=F.col(f"`{vector_col}`").cast("array<double>"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("vector") > 0))
    fill = F.array_repeat(F.lit(0).cast("long"), F.pmod(-F.size("vector"), F.lit(parts)))
    return rows.select("row", "id", F.size("vector").alias("size"), F.concat(F.transform("vector", lambda x: F.floor(x * SCALE)), fill).alias("vector"))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    return np.split(np.array([r.vector for r in first], np.int64), parts, axis=1) if first else []


def improved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    widths = [b.shape[1] for b in books]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(b) for b in books]
        total, count = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for k, part in enumerate(np.split(_matrix(batch.column(0), sum(widths)), len(books), axis=1)):
                codes, _ = trees[k].nearest(part)
                np.add.at(total[k], codes, part)
                count[k] += np.bincount(codes, minlength=len(count[k]))
        rows = [(k, int(e), int(count[k][e]), total[k][e]) for k in range(len(books)) for e in np.flatnonzero(count[k])]
        if rows:
            part, entry, n, values = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n, pa.int64()),
                                              pa.array(values, pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    found = vectors.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
    found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(widths[0])]).alias("total"))
    books = [b.copy() for b in books]
    # One row for each entry that has any part.
    for r in found.collect():
        books[r.part][r.entry] = [x // r.n for x in r.total]
    return books


def encode_vectors(df: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id", parts: int = 4, entries: int = 256,
                   rounds: int = 4, keep: Sequence[str] | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows that have a vector, with its ``code`` (the number of each part's entry, two hex digits
    each) and ``error`` (the squared distances added up), and the codebooks.  ``keep`` names the input
    columns to return, by default all.  ``entries`` is 256 at most.

    - Rows are left out if the vector is NULL or empty, holds NULL, NaN or an infinite component or one
      of 131,072 or more, or differs in length from that of the smallest id.
    - Fewer vectors than ``entries`` give a smaller codebook.  An entry that no part is nearest to stays.
    - Rows that repeat, share an id or have none are coded one by one; those without an id come last
      when the codebooks start.
    - An empty table gives an empty result and no codebooks.
    - Input columns keep their names and values; one that is called like an added column gives way."""
    vectors = written(whole_number_vectors(df, vector_col, parts, keep, id_col), "vectors")
    size = vectors.agg(F.min(F.struct(F.col("id").isNull(), "id", "vector", "size")).alias("first")).first().first
    vectors = vectors.where(F.col("size") == F.lit(size and size.size))
    books = first_codebooks(vectors, parts, entries)
    width = sum(b.shape[1] for b in books)
    for _ in range(rounds if books else 0):
        books = improved(vectors, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(b) for b in books]
        for batch in batches:
            if not len(batch):
                continue
            found = [t.nearest(p) for t, p in zip(trees, np.split(_matrix(batch.column(1), width), len(books), axis=1))]
            codes = np.stack([n for n, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes().hex() for c in codes]),
                                              pa.array(sum(s for _, s in found))], ["row", "code", "error"])

    rows = vectors.select("row", "vector")
    schema = StructType([rows.schema["row"]]).add("code", "string").add("error", "long")
    return unpacked(rows.mapInArrow(encode, schema), "code", "error"), books


def codebook_digest(books: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components, entry by entry."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error and that of its label."""
    coded, books = encode_vectors(read_table(spark, root, "embeddings"), keep=["vec_id", "label"])
    coded = written(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("_label")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

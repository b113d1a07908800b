"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so every machine and every order of rows gives
the same codebooks.  The nearest entry is found by slices: along each dimension
the entries are sorted, and the entries before each place form a bit mask.  A
first guess gives a radius; along each dimension the entries within it are one
slice, the difference of two masks.  Only entries in all slices are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.session import run_dir

# Components from here on, in either direction, would overflow squared distances.
LARGEST = 1 << 27


class Slices:
    """Nearest entries of one codebook, an (entries, dimensions) array of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        count, width = self.entries.shape
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.places = np.take_along_axis(self.entries, order, axis=0)
        # before[d, r]: bits of the r entries that come first along dimension d.
        bits = np.zeros((width, count + 1, (count + 63) // 64), np.uint64)
        for r in range(count):
            bits[np.arange(width), r + 1, order[r] // 64] = np.uint64(1) << (order[r] % 64).astype(np.uint64)
        self.before = np.bitwise_or.accumulate(bits, axis=1)
        self.widest = int(np.argmax(np.ptp(self.entries, axis=0))) if width else None
        self.by_widest = order[:, self.widest] if width else None

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from each point by at most ``radius`` in every dimension."""
        found = np.broadcast_to(np.bitwise_or.reduce(self.before[:, -1], axis=0), (len(points), self.before.shape[2])).copy()
        for d in range(points.shape[1]):
            first = np.searchsorted(self.places[:, d], points[:, d] - radius, side="left")
            last = np.searchsorted(self.places[:, d], points[:, d] + radius, side="right")
            found &= self.before[d, last] ^ self.before[d, first]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the lowest of equally near ones, and its squared distance."""
        if self.widest is None:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        middle = np.searchsorted(self.places[:, self.widest], points[:, self.widest])
        guess = self.by_widest[np.minimum(middle, len(self.entries) - 1)]
        radius = np.sqrt(((points - self.entries[guess]) ** 2).sum(axis=1)).astype(np.int64) + 1
        masks = self.within(points, radius)
        best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero((masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1))
            away = ((points[rows] - entry) ** 2).sum(axis=1)
            nearer = away < distance[rows]
            best[rows[nearer]], distance[rows[nearer]] = k, away[nearer]
        return best, distance


def _cuts(dimensions: int, parts: int) -> np.ndarray:
    """Where the parts of a vector begin and end; sizes differ by one at most."""
    return np.array([dimensions * p // parts for p in range(parts + 1)])


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions).astype(np.int64)


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and ``whole``, the components as floor(scale * x), of vectors without null, infinite or huge components."""
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(usable).select(*keep, whole.alias("whole"))


def fit_codebooks(whole: DataFrame, id_col: str, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """One codebook for each part, an (entries, dimensions) array; no usable vector gives none.

    The vectors with the smallest ids are the first entries.  In each round all
    vectors are assigned, and an entry moves to the mean of its parts, rounded
    down; one without parts stays.  Only sums by entry reach the driver.
    """
    first = whole.orderBy(F.asc_nulls_last(id_col), "whole").select("whole").limit(entries).collect()
    if not first:
        return []
    dimensions = len(first[0].whole)
    cuts = _cuts(dimensions, parts)
    start = np.array([r.whole for r in first if len(r.whole) == dimensions], np.int64).reshape(-1, dimensions)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    for _ in range(rounds):
        slices = [Slices(book) for book in books]

        def sums(batches, slices=slices):
            total = np.zeros((len(slices[0].entries), dimensions), np.int64)
            used = np.zeros((len(slices), len(total)), np.int64)
            for batch in batches:
                points = _matrix(batch.column(0), dimensions)
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    best, _ = slices[p].nearest(points[:, a:b])
                    used[p] += np.bincount(best, minlength=len(total))
                    np.add.at(total[:, a:b], best, points[:, a:b])
            entry, place = np.indices(total.shape)
            columns = [entry.ravel(), place.ravel(), total.ravel(), np.repeat(used, np.diff(cuts), axis=0).T.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "place", "total", "used"])

        same_size = whole.select("whole").where(F.size("whole") == dimensions)
        found = same_size.mapInArrow(sums, "entry long, place long, total long, used long")
        moved = np.concatenate(books, axis=1)
        for r in found.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("used").alias("used")).where("used > 0").collect():
            moved[r.entry, r.place] = r.total // r.used
        before, books = books, [moved[:, a:b] for a, b in zip(cuts, cuts[1:])]
        if all(np.array_equal(x, y) for x, y in zip(before, books)):
            break  # further rounds would change nothing either
    return books


def encode(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The columns of ``whole`` but the vector, with ``code``, one byte a part, and ``error``, the squared distance to the code's vector."""
    kept = whole.drop("whole")
    schema = kept.select("*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    if not books:
        return whole.sparkSession.createDataFrame([], schema)
    cuts = np.cumsum([0] + [book.shape[1] for book in books])
    slices, names = [Slices(book) for book in books], [*kept.columns, "code", "error"]

    def codes(batches):
        for batch in batches:
            points = _matrix(batch.column(batch.num_columns - 1), cuts[-1])
            found = [s.nearest(points[:, a:b]) for s, a, b in zip(slices, cuts, cuts[1:])]
            code = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            added = [pa.array([row.tobytes() for row in code], pa.binary()), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + added, names)

    return whole.where(F.size("whole") == int(cuts[-1])).select(*kept.columns, "whole").mapInArrow(codes, schema)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, as (id, ``keep``, code, error), and the codebooks they refer to.

    Vectors that are null, or hold null, infinite, NaN or huge components
    (from 2**27 / ``scale`` on), are left out, and so are those of another
    length than the first.  Repeated rows each get their code; rows without an
    id too.  Fewer vectors than ``entries`` give smaller codebooks, an empty
    table gives none.  Other columns do not matter.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte a part needs 1 to 256 entries")
    folder = run_dir(vectors.sparkSession, "vector_codes")
    whole = stored(whole_vectors(vectors, vector_col, scale, (id_col, *keep)), f"{folder}/whole")
    books = fit_codebooks(whole, id_col, parts, entries, rounds)
    return stored(encode(whole, books), f"{folder}/codes"), books

"""Groups of nearly equal vectors, found exactly with products of small whole numbers.

Distinct vectors of a label are laid along one fixed direction and cut into
tiles of similar size, so a large label gives many tiles.  Two vectors above
the threshold lie close together in every direction, so tiles too far apart
never meet.  Of two tiles that do, all components are rounded to 8 bits and
multiplied as matrices.  What rounding took from each vector bounds the error;
only pairs that may reach the threshold are computed again from the vectors
themselves.  A pair of tiles gives one row for each linked vector, however many
links there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graphs import components, stored
from cohortlens.session import broadcast_if_small, run_dir

# Rows of one tile that are multiplied with the other tile at a time.
BLOCK_ROWS = 256
# Whole products of so many dimensions are exact in single precision.
EXACT_DIMENSIONS = 1024


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, scaled to length one in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class Rounded:
    """Unit vectors as ``scale * steps``, steps being whole numbers up to 127, and the length of what that leaves out."""

    def __init__(self, units: np.ndarray):
        self.scale = np.abs(units).max(axis=1) / 127
        steps = np.rint(units / self.scale[:, None])
        self.error = np.linalg.norm(units - steps * self.scale[:, None], axis=1)
        self.steps = steps.astype(np.int8)

    def possible(self, rows: slice, other: Rounded, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, row of ``other``) whose true product may reach ``cosine``.

        With x = x' + e and y = y' + f, the product xy differs from x'y' by at
        most |e| (1 + |f|) + |f|.  A first pass takes the largest |f| for all.
        """
        products = 0
        for d in range(0, self.steps.shape[1], EXACT_DIMENSIONS):
            part = slice(d, d + EXACT_DIMENSIONS)
            products = products + self.steps[rows, part].astype(np.float32) @ other.steps[:, part].astype(np.float32).T
        scale, error, most = self.scale[rows], self.error[rows], other.error.max()
        least = (cosine - error * (1 + most) - most - 1e-5) / scale
        a, b = np.nonzero(products * other.scale.astype(np.float32) >= least[:, None].astype(np.float32))
        bound = error[a] * (1 + other.error[b]) + other.error[b] + 1e-9
        near = products[a, b].astype(np.float64) * scale[a] * other.scale[b] >= cosine - bound
        return a[near] + rows.start, b[near]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``nodes`` is known to hang together with."""
    found = parent[nodes]
    while True:
        above = parent[found]
        if np.array_equal(above, found):
            return found
        found = above


def tile_links(units: np.ndarray, first: int, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, how many others it links with, and a vector that stands for its group.

    The first ``first`` vectors meet all later ones; if there are no later ones, they meet each other.
    """
    alone = first == len(units)
    start = 0 if alone else first
    left, right = Rounded(units[:first]), Rounded(units[start:])
    links, parent = np.zeros(len(units), np.int64), np.arange(len(units))
    for at in range(0, first, BLOCK_ROWS):
        a, b = left.possible(slice(at, min(at + BLOCK_ROWS, first)), right, cosine)
        b = b + start
        if alone:
            a, b = a[a < b], b[a < b]
        if not len(a):
            continue
        rows, a = np.unique(a, return_inverse=True)
        columns, b = np.unique(b, return_inverse=True)
        close = np.zeros((len(rows), len(columns)), bool)
        close[a, b] = (units[rows] @ units[columns].T)[a, b] >= cosine
        links[rows] += close @ copies[columns]
        links[columns] += copies[rows] @ close
        for row, linked in zip(rows, close):
            if linked.any():
                roots = _roots(parent, np.append(columns[linked], row))
                parent[roots] = roots.min()
    return links, _roots(parent, np.arange(len(units)))


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        table = table.take(np.argsort(tile, kind="stable"))
        links, root = tile_links(_units(table["vector"]), int((tile == tile.min()).sum()), table["copies"].to_numpy(), cosine)
        linked, node = np.flatnonzero(links), table["node"].to_numpy()
        return pa.table({"key": table["key"].take(linked), "node": node[linked], "links": links[linked], "other": node[root[linked]]})

    return compare


def _laid_out(distinct: DataFrame) -> DataFrame:
    """``distinct`` with ``place``, where each vector lies along a direction that depends only on its length."""

    def places(batches):
        for batch in batches:
            column, at = batch.column(batch.schema.get_field_index("vector")), np.zeros(batch.num_rows)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                direction = np.random.default_rng(0).normal(size=size)
                at[rows] = _units(column.take(pa.array(rows))) @ (direction / np.linalg.norm(direction))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names)

    names = [*distinct.columns, "place"]
    return distinct.mapInArrow(places, distinct.withColumn("place", F.lit(0.0)).schema)


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tile_rows: int = 16384,
) -> DataFrame:
    """For every row its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same label and length link if their cosine is at least
    ``cosine`` (above 0).  ``n_links`` counts the other rows that a vector links
    with directly, equal ones included; ``component_id`` is the smallest id
    reachable by links, and the row with that id is ``kept``.  Rows without an
    id or label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing and are kept.  Repeated rows are
    vectors of their own with one id.  Other columns do not matter.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "vector_links")
    vector, inf = F.col(vector_col), F.lit(float("inf"))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < inf, F.lit(False))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull(), F.lit(False))
    # Two hashes stand for label and vector.
    content = F.struct(F.xxhash64(label_col, vector), F.xxhash64(F.lit(1), label_col, vector))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.when(usable, content).alias("key"))

    same = rows.where("key is not null").groupBy("key", "label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(_laid_out(same.withColumn("dimensions", F.size("vector"))), f"{folder}/distinct")
    # Ranges over (label, place) cut through large labels; their number is stored, as a second sampling could cut elsewhere.
    tiles = distinct.repartitionByRange(max(1, math.ceil(distinct.count() / tile_rows)), "label", "dimensions", "place")
    tiles = stored(tiles.withColumn("tile", F.spark_partition_id()), f"{folder}/tiles")
    group = ["label", "dimensions"]
    spans = tiles.groupBy(*group, "tile").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    ends = spans.select(*group, F.col("tile").alias("last"), F.col("low").alias("next_low"))
    farthest = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
    meet = spans.withColumnRenamed("tile", "first").join(ends, group).where((F.col("first") <= F.col("last")) & (F.col("next_low") - F.col("high") <= farthest))
    meet = meet.select(*group, "first", "last", F.explode(F.array_distinct(F.array("first", "last"))).alias("tile"))
    pairs = tiles.join(broadcast_if_small(meet), [*group, "tile"]).groupBy(*group, "first", "last")
    result = "key struct<col1:long,col2:long>, node long, links long, other long"
    found = stored(pairs.applyInArrow(_compare(cosine), result), f"{folder}/found")

    copied = distinct.where("copies > 1").select("key", "node", (F.col("copies") - 1).alias("links"))
    counts = found.select("key", "node", "links").union(copied).groupBy("key").agg(F.min("node").alias("node"), F.sum("links").alias("n_links"))
    whole = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = counts.join(whole, "node", "left").select("key", "n_links", F.coalesce("component", "node").alias("component_id"))
    # Rows without a key are spread by their id.
    joined = rows.select("id", "key", F.coalesce("key.col1", F.xxhash64("id")).alias("deal")).join(
        linked.withColumn("deal", F.col("key.col1")), ["deal", "key"], "left"
    )
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))

"""Exact similarity join of documents by the Jaccard distance of their word n-grams.

The join works on distinct shingle sets, so copies cost no comparisons:

1. *Neighbourhoods.*  Document pivots alone cannot partition a corpus: almost
   every document lies at distance near 1 from every pivot, inside every
   window.  So the universe of shingles is first cut into slices.  Two sets
   within the threshold differ in fewer shingles than there are slices, so
   they agree in some slices entirely.  Each set keeps just its rarest slices,
   as many as can differ plus one; slices of common passages drop out, and no
   linked pair is lost.  Sets connected by kept slices form a neighbourhood.
2. *Voronoi regions.*  A neighbourhood larger than ``region_rows`` is cut by
   pivots: each set belongs to the region of its nearest pivot and also visits
   every region whose pivot is at most twice the threshold distance farther.
   By the triangle inequality both sets of a link meet in a region.  Regions
   that are still too large are cut again; those that pivots cannot reduce are
   cut into pairs of blocks, so a task holds a bounded number of sets.
3. *Region joins.*  Inside a region all intersections are counted exactly with
   matrix products, and only a spanning forest of the links is returned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.graphs import components, stored
from cohortlens.llm.words import NON_SPACE, Texts, hash_windows, hash_words, mix, row_sums, signed
from cohortlens.session import run_dir


class Threshold(NamedTuple):
    """Link when intersection / union >= numerator / denominator."""

    numerator: int
    denominator: int

    def spare(self, size):
        """Most shingles in which a set of ``size`` differs from a linked one."""
        return size * (self.denominator - self.numerator) // self.numerator


# Sizes of one class differ by less than this factor; slices are equal within a class.
CLASS_RATIO = 1.5
# Slices per shingle that may differ.
SLICES_PER_SPARE = 1.25
MAX_LEVELS = 3


def _distinct(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row, and each row's range of them."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:])]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return np.concatenate(parts) if parts else hashes, np.concatenate([[0], np.cumsum(sizes)])


def _sets(column: pa.Array, words: int):
    """For small runs of rows: (first row, sorted distinct shingles, ranges, set ids)."""
    step = 1024
    for at in range(0, len(column), step):
        shingles, ranges = _distinct(*hash_windows(hash_words(Texts.of(column.slice(at, step)), NON_SPACE), words))
        yield at, shingles, ranges, mix(row_sums(mix(shingles), ranges) + np.diff(ranges).astype(np.uint64))


def set_ids(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, set_id): documents with equal shingle sets share a set id."""

    def run(batches):
        for batch in batches:
            for at, _, ranges, ids in _sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(ids)), pa.array(np.diff(ranges)), signed(ids)],
                    ["doc_id", "n_shingles", "set_id"],
                )

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _class_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)


def _slices_of(level: np.ndarray, threshold: Threshold) -> np.ndarray:
    top = np.ceil(CLASS_RATIO ** (level + 1.0)).astype(np.int64)
    return (SLICES_PER_SPARE * threshold.spare(top)).astype(np.int64) + 2


def slice_keys(docs: DataFrame, words: int, threshold: Threshold, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(slice_key, set_id, surplus): the slices of every set; ``surplus`` of a set's slices may be left out.

    A pair is looked for in the size class of its larger set, so a set near the
    top of its class also gives slices for the next one.  Sets too small to
    differ from a linked one give none.  A task gives each set once.
    """

    def run(batches):
        done = set()
        for batch in batches:
            for _, shingles, ranges, ids in _sets(batch.column(0), words):
                sizes = np.diff(ranges)
                spare = threshold.spare(sizes)
                new = np.array([i not in done and not done.add(i) for i in ids.tolist()], dtype=bool) & (spare > 0)
                own = _class_of(sizes)
                largest = _class_of(sizes * threshold.denominator // threshold.numerator)
                for level_of, rows in ((own, new), (own + 1, new & (largest > own))):
                    rows = np.flatnonzero(rows)
                    if not len(rows):
                        continue
                    count = _slices_of(level_of[rows], threshold)
                    begin = np.concatenate([[0], np.cumsum(count)])
                    of = np.repeat(np.arange(len(rows)), sizes[rows])
                    take = np.repeat(ranges[rows] - np.concatenate([[0], np.cumsum(sizes[rows])])[:-1], sizes[rows])
                    values = mix(shingles[take + np.arange(len(take))] + np.uint64(1))
                    slot = begin[of] + ((values >> np.uint64(33)).astype(np.int64) % count[of])
                    order = np.argsort(slot, kind="stable")
                    found = np.searchsorted(slot[order], np.arange(begin[-1] + 1))
                    content = row_sums(mix(values)[order], found)
                    at = np.repeat(np.arange(len(rows)), count)
                    place = (np.arange(begin[-1]) - begin[at]).astype(np.uint64) + (level_of[rows][at].astype(np.uint64) << np.uint64(32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            signed(mix(content + mix(place + np.uint64(1)))),
                            signed(ids[rows][at]),
                            pa.array((count - spare[rows] - 1)[at].astype(np.int32)),
                        ],
                        ["slice_key", "set_id", "surplus"],
                    )

    kept = docs.where(F.col(id_col).isNotNull()).select(F.col(text_col).alias("text"))
    return kept.mapInArrow(run, "slice_key long, set_id long, surplus int")


def _shared_slices(batches):
    """Distinct rows of the slices that several sets have; rows come sorted by slice and set.

    The first and the last slice of a partition may have rows in another one too, so their rows stay.
    """
    held, held_shared = None, True  # unknown for the first row, so assumed
    for batch in batches:
        now = [column.to_numpy() for column in batch.columns]
        if not len(now[0]):
            continue
        key, of, surplus = now if held is None else (np.concatenate(pair) for pair in zip(held, now))
        new = np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1]))
        key, of, surplus = key[new], of[new], surplus[new]
        same = key[1:] == key[:-1]
        keep = np.append(held_shared, same) | np.append(same, False)
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][keep[:-1]]) for c in (key, of, surplus)], ["slice_key", "set_id", "surplus"])
        held, held_shared = [key[-1:], of[-1:], surplus[-1:]], keep[-1]
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], ["slice_key", "set_id", "surplus"])


def neighbourhoods(keys: DataFrame) -> DataFrame:
    """(set_id, region): sets connected by slices that are rare for both."""
    # One shuffle of all slices; ranges over (slice, set) also cut through a common slice.
    ranges = keys.repartitionByRange("slice_key", "set_id").sortWithinPartitions("slice_key", "set_id")
    met = stored(ranges.mapInArrow(_shared_slices, keys.schema), run_dir(keys.sparkSession, "shared_slices"))
    shared = met.groupBy("slice_key").agg(F.count("*").alias("n")).where("n > 1")
    common = met.join(shared, "slice_key")
    # Of all slices of a set, the most frequent ones up to the surplus are left out.
    rank = F.row_number().over(Window.partitionBy("set_id", "surplus").orderBy(F.desc("n"), "slice_key"))
    rare = common.withColumn("rank", rank).where("rank > surplus").select("slice_key", "set_id")
    rare = stored(rare, run_dir(keys.sparkSession, "rare_slices"))
    first = rare.groupBy("slice_key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    links = rare.join(first.where("first < last"), "slice_key").select("set_id", "first")
    return components(links, "set_id", "first").toDF("set_id", "region")


MEMBERS = "region long, set_id long, home boolean, shingles array<long>"


def members(docs: DataFrame, regions: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle sets of one document per set; ``regions`` is (doc_id, set_id, region)."""

    def run(batches):
        for batch in batches:
            text, wanted, region = batch.columns
            for at, shingles, ranges, ids in _sets(text, words):
                rows = np.flatnonzero(ids.view(np.int64) == wanted.slice(at, len(ids)).to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), signed(shingles)).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [region.slice(at, len(ids)).take(pa.array(rows)), signed(ids[rows]), pa.array(np.ones(len(rows), bool)), lists],
                    ["region", "set_id", "home", "shingles"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(regions, "doc_id").select("text", "set_id", "region").mapInArrow(run, MEMBERS)


def _visits(threshold: Threshold):
    """Each set goes home to its nearest pivot and visits every region within the window."""
    window = 2 * (1 - threshold.numerator / threshold.denominator) + 1e-9

    def run(batches):
        for batch in batches:
            out = []
            for region, set_id, home, own, pivots in zip(*(c.to_pylist() if i < 3 else c for i, c in enumerate(batch.columns))):
                own, distances = own.values.to_numpy(), []
                for pivot in pivots.values:
                    pivot = pivot.values.to_numpy()
                    both = np.intersect1d(own, pivot, assume_unique=True).size
                    distances.append(1 - both / (own.size + pivot.size - both))
                nearest = int(np.argmin(distances))
                out += [(region, k, set_id, home and k == nearest) for k, d in enumerate(distances) if d <= distances[nearest] + window]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, [pa.int64(), pa.int32(), pa.int64(), pa.bool_()])],
                ["region", "pivot", "set_id", "home"],
            )

    return run


def bounded_regions(sets: DataFrame, threshold: Threshold, region_rows: int, region_shingles: int) -> DataFrame:
    """Cut regions until each holds at most ``region_rows`` sets and about ``region_shingles`` shingles.

    Every linked pair of a region of ``sets`` still meets in some region, where
    at least one of the two is at home.
    """
    spark, folder = sets.sparkSession, run_dir(sets.sparkSession, "regions")
    parts = F.ceil(F.greatest(F.count("*") / region_rows, F.sum(F.size("shingles")) / region_shingles))
    done = []
    for level in range(MAX_LEVELS + 1):
        large = stored(sets.groupBy("region").agg(F.count("*").alias("n"), parts.alias("parts")).where("parts > 1"), f"{folder}/large{level}")
        if large.isEmpty():
            return _union([*done, sets])
        done.append(sets.join(large, "region", "left_anti"))
        sets = sets.join(large, "region")
        chance = F.pmod(F.xxhash64("set_id", F.lit(level)), F.col("n"))
        first = F.row_number().over(Window.partitionBy("region").orderBy(chance, "set_id"))
        pivots = sets.where(chance < 32).withColumn("k", first).where(F.col("k") <= F.least(F.col("parts") + 1, F.lit(8)))
        pivots = pivots.groupBy("region").agg(F.collect_list("shingles").alias("pivots"))
        visits = sets.join(pivots, "region").select("region", "set_id", "home", "shingles", "pivots")
        visits = stored(visits.mapInArrow(_visits(threshold), "region long, pivot int, set_id long, home boolean"), f"{folder}/visits{level}")
        # Pivots are worth it where they halve the comparisons.
        work = visits.groupBy("region", "pivot").agg(F.count("*").alias("m")).groupBy("region").agg(F.sum(F.col("m") * F.col("m")).alias("work"))
        cut = large.join(work, "region").where((F.col("work") * 2 <= F.col("n") * F.col("n")) & F.lit(level < MAX_LEVELS)).select("region")
        blocks = F.col("parts") * 2
        block = F.pmod(F.xxhash64("set_id"), blocks)
        paired = sets.join(cut, "region", "left_anti").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        done.append(
            paired.select(F.xxhash64("region", F.least(block, "other"), F.greatest(block, "other")).alias("region"), "set_id", "home", "shingles")
        )
        shingles = sets.join(cut, "region", "left_semi").select("region", "set_id", "shingles").dropDuplicates(["region", "set_id"])
        sets = stored(
            visits.join(shingles, ["region", "set_id"]).select(F.xxhash64("region", "pivot").alias("region"), "set_id", "home", "shingles"),
            f"{folder}/sets{level}",
        )
    return _union(done)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df.select(*out.columns))
    return out.select("region", "set_id", "home", "shingles")


def _forest(linked: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric boolean matrix."""
    root = np.full(len(linked), -1)
    for row in range(len(linked)):
        if root[row] < 0:
            edge = np.zeros(len(linked), bool)
            edge[row] = True
            while edge.any():
                root[edge] = row
                edge = linked[edge].any(axis=0) & (root < 0)
    return root


def region_links(regions: DataFrame, threshold: Threshold) -> DataFrame:
    """(a, b): a spanning forest of the links in each region, found by exact comparison."""
    numerator, denominator = threshold

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, home = table["set_id"].to_numpy(), table["home"].to_numpy()
        lists = table["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        values, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        row, column = row[times[column] > 1], column[times[column] > 1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
        common = np.zeros((len(ids), len(ids)), np.float32)
        width = max(64, (1 << 22) // max(len(ids), 1))
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [at, at + width])
            has = np.zeros((len(ids), min(width, int(column[-1]) + 1 - at)), np.float32)
            has[row[low:high], column[low:high] - at] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        either = sizes[:, None] + sizes[None, :] - common
        root = _forest((denominator * common >= numerator * either) & (home[:, None] | home[None, :]))
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return regions.groupBy("region").applyInArrow(run, "a long, b long")


def link_documents(
    docs: DataFrame,
    words: int = 5,
    threshold: Threshold = Threshold(80, 100),
    id_col: str = "doc_id",
    text_col: str = "text",
    region_rows: int = 2000,
    region_shingles: int = 2_000_000,
) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents connected by similarity.

    Documents link when the Jaccard similarity of their distinct ``words``-word
    shingles reaches ``threshold``; ``component_id`` is the smallest document id
    reachable by links, the document's own if it has none.  A text with fewer
    words is one shingle; null, empty and white texts have none and link with
    nothing.  Repeated rows stay, one output row for each.  Rows without an id
    link with nothing and get a null component.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar_documents")
    sets = stored(set_ids(docs, words, id_col, text_col), f"{folder}/sets")
    regions = neighbourhoods(slice_keys(docs, words, threshold, id_col, text_col))
    first = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    inside = stored(members(docs, regions.join(first, "set_id"), words, id_col, text_col), f"{folder}/members")
    links = region_links(bounded_regions(inside, threshold, region_rows, region_shingles), threshold)
    groups = components(links).toDF("set_id", "root")
    least = groups.join(first, "set_id").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = first.join(groups, "set_id", "left").join(least, "root", "left")
    grouped = grouped.select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(grouped, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))

"""Passages of benchmark items inside training documents, found by winnowing.

A passage counts when ``span`` consecutive words of an item stand in a document
(or the whole item, if it is shorter).  For a passage length L, both sides hash
all runs of ceil(L/2) words and keep the smallest hash of every window of runs
that fits into L words.  Whatever L words two texts share, the window inside
them keeps the same run on both sides, so no passage is missed.  Fingerprints
are joined, and every hit is extended to the full passages around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.llm.words import ALPHANUMERIC, Texts, hash_windows, hash_words, mix, sequence_ids, signed
from cohortlens.session import run_dir

ROWS = 1024


def _chunks(column: pa.Array):
    for at in range(0, len(column), ROWS):
        yield at, hash_words(Texts.of(column.slice(at, ROWS)), ALPHANUMERIC)


def _run_length(length: int) -> int:
    return (length + 1) // 2


def _kept_runs(words, length: int):
    """(word number in all rows, hash) of the runs that winnowing keeps in rows of at least ``length`` words."""
    size = _run_length(length)
    window = length - size + 1
    if len(words.hashes) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    # Every start of a run, also across rows: those are never inside a full window of one row.
    runs = np.zeros(len(words.hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : len(words.hashes) - size + 1 + k]
    runs = mix(runs + np.uint64(length))
    whole = np.zeros(len(runs) - window + 1, dtype=bool)
    for a, b in zip(words.rows[:-1], words.rows[1:]):
        whole[a : max(a, b - length + 1)] = True
    least = runs[: len(whole)].copy()
    for k in range(1, window):
        np.minimum(least, runs[k : len(whole) + k], out=least)
    kept = np.zeros(len(runs), dtype=bool)
    for k in range(window):
        kept[k : len(whole) + k] |= whole & (least == runs[k : len(whole) + k])
    at = np.flatnonzero(kept)
    return at, runs[at]


def _item_table(batches, span: int):
    """Fingerprints (kind 0) and passages (kind 1) of benchmark items."""
    for batch in batches:
        for first, words in _chunks(batch.column(1)):
            counts = words.counts()
            for length in range(1, span + 1):
                rows = np.flatnonzero(counts >= span if length == span else counts == length)
                if not len(rows):
                    continue
                at, runs = _kept_runs(words, length)
                row = np.searchsorted(words.rows, at, side="right") - 1
                mine = np.isin(row, rows)
                windows, ranges = hash_windows(words, length)
                of = np.repeat(np.arange(len(counts)), np.diff(ranges))
                chosen = np.isin(of, rows)
                item = np.concatenate([row[mine], of[chosen]])
                kind = np.repeat([0, 1], [mine.sum(), chosen.sum()]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(counts)).take(pa.array(item)),
                        pa.array(kind),
                        pa.array(np.full(len(item), length, np.int32)),
                        signed(np.concatenate([runs[mine], mix(windows[chosen] + np.uint64(length))])),
                    ],
                    ["item_id", "kind", "length", "hash"],
                )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Two tables: documents (doc_id, n_words, text_id) and passages (text_id, start, length, item_id).

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z folded.  ``start`` counts words from 0.  Texts with the same words share
    a ``text_id`` and are searched once.  Null texts have no words and no
    passages; repeated rows stay in the first table; an empty benchmark gives
    no passages.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "benchmark_overlap")
    items = benchmark.select(F.col(item_id_col).cast("long"), F.col(item_text_col))
    items = items.mapInArrow(lambda b: _item_table(b, span), "item_id long, kind int, length int, hash long")
    items = stored(items.distinct(), f"{folder}/items")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most ``span`` values
    doc_id = F.col(id_col).cast("long")
    # Leads back to a row's text, also where the row has no id.
    key = F.coalesce(doc_id, F.xxhash64(text_col)).alias("key")
    texts = docs.select(doc_id.alias("doc_id"), F.col(text_col).alias("text"), key)

    def describe(batches):
        for batch in batches:
            for first, words in _chunks(batch.column(1)):
                counts = words.counts()
                of_rows = [batch.column(c).slice(first, len(counts)) for c in (0, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*of_rows, pa.array(counts), signed(sequence_ids(words))],
                    ["doc_id", "key", "n_words", "text_id"],
                )

    def fingerprints(batches):
        done = set()
        for batch in batches:
            for _, words in _chunks(batch.column(0)):
                ids = sequence_ids(words)
                new = np.array([i not in done and not done.add(i) for i in ids.tolist()], dtype=bool)
                for length in lengths:
                    at, runs = _kept_runs(words, length)
                    row = np.searchsorted(words.rows, at, side="right") - 1
                    at, runs, row = at[new[row]], runs[new[row]], row[new[row]]
                    yield pa.RecordBatch.from_arrays(
                        [signed(ids[row]), pa.array((at - words.rows[row]).astype(np.int32)), signed(runs)],
                        ["text_id", "at", "hash"],
                    )

    def extend(batches):
        for batch in batches:
            text, wanted, hits = batch.columns
            for first, words in _chunks(text):
                counts = words.counts()
                same = sequence_ids(words).view(np.int64) == wanted.slice(first, len(counts)).to_numpy()
                near = hits.slice(first, len(counts)).to_pylist()
                for length in lengths:
                    windows, ranges = hash_windows(words, length)
                    chosen = np.zeros(len(windows), dtype=bool)
                    for row in np.flatnonzero(same & (counts >= length)):
                        at = np.asarray(near[row])[:, None] - np.arange(length - _run_length(length) + 1)
                        at = at[(at >= 0) & (at <= counts[row] - length)]
                        chosen[ranges[row] + at] = True
                    of = np.repeat(np.arange(len(counts)), np.diff(ranges))[chosen]
                    yield pa.RecordBatch.from_arrays(
                        [
                            wanted.slice(first, len(counts)).take(pa.array(of)),
                            pa.array((np.flatnonzero(chosen) - ranges[of]).astype(np.int32)),
                            pa.array(np.full(len(of), length, np.int32)),
                            signed(mix(windows[chosen] + np.uint64(length))),
                        ],
                        ["text_id", "start", "length", "hash"],
                    )

    documents = stored(texts.mapInArrow(describe, "doc_id long, key long, n_words long, text_id long"), f"{folder}/documents")
    marks = items.where("kind = 0").select("hash").distinct()
    prints = texts.select("text").mapInArrow(fingerprints, "text_id long, at int, hash long")
    hits = prints.join(marks, "hash").groupBy("text_id").agg(F.collect_set("at").alias("hits"))
    hits = stored(hits, f"{folder}/hits")
    first = documents.join(hits, "text_id").groupBy("text_id").agg(F.min("key").alias("key"))
    near = stored(hits.join(first, "text_id"), f"{folder}/near")
    around = texts.join(near, "key").select("text", "text_id", "hits")
    around = around.mapInArrow(extend, "text_id long, start int, length int, hash long")
    passages = around.join(items.where("kind = 1"), ["length", "hash"]).select("text_id", "start", "length", "item_id")
    return documents.drop("key"), stored(passages.distinct(), f"{folder}/passages")


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, **columns: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any passage and ``items`` lists the ids of
    the items found, sorted as text.  Items without an id mark words but are not
    listed.  See :func:`find_passages` for the words and the odd cases.
    """
    documents, passages = find_passages(docs, benchmark, span, **columns)
    ends = F.col("start") + F.col("length")
    before = Window.partitionBy("text_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = passages.select("text_id", "start", "length").distinct()
    reached = F.greatest(F.col("start"), F.coalesce(F.max(ends).over(before), F.lit(0)))
    covered = spans.select("text_id", F.greatest(ends - reached, F.lit(0)).alias("new"))
    words = covered.groupBy("text_id").agg(F.sum("new").alias("n_hit"))
    found = passages.groupBy("text_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    out = documents.join(words.join(found, "text_id"), "text_id", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"), (hit > 0).alias("contaminated"))

"""Document quality learnt from few labels by two views that teach each other.

One classifier sees the text, the other only the page's metadata.  Each round,
both label the unlabelled documents they are surest of, and the other view
learns from those.  On held-out labels the views are calibrated, and their
log-odds are averaged to score every document.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.llm.words import ALPHANUMERIC, Texts, hash_words, mix, row_blocks
from cohortlens.session import run_dir

WORD_BUCKETS, META_BUCKETS = 256, 512
# Bytes by what they are: letters, capitals, digits, white space, line breaks, stops, other ASCII, non-ASCII.
_CLASSES = np.full(256, 6, np.int64)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[[9, 11, 12, 13, 32]] = 0, 1, 2, 3
_CLASSES[10], _CLASSES[[33, 44, 46, 63]], _CLASSES[128:] = 4, 5, 7


def content_features(column: pa.Array) -> np.ndarray:
    """Shares of hashed words and of kinds of characters, and how varied the words are."""
    texts = Texts.of(column)
    out = np.zeros((len(column), WORD_BUCKETS + 10), np.float32)
    for first, last in row_blocks(texts):
        rows, offsets = last - first, texts.offsets[first : last + 1]
        part = Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        words = hash_words(part, ALPHANUMERIC)
        n = np.maximum(words.counts(), 1)[:, None]
        of = np.repeat(np.arange(rows), words.counts())
        buckets = np.bincount(of * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=rows * WORD_BUCKETS)
        out[first:last, :WORD_BUCKETS] = np.sqrt(buckets.reshape(rows, -1) / n)
        row = np.repeat(np.arange(rows), np.diff(part.offsets))
        kinds = np.bincount(row * 8 + _CLASSES[part.data], minlength=rows * 8).reshape(rows, 8)
        out[first:last, WORD_BUCKETS : WORD_BUCKETS + 8] = 3 * np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))
        _, at = np.unique(words.hashes + mix(of.astype(np.uint64)), return_index=True)
        out[first:last, -2] = 3 * np.bincount(of[at], minlength=rows) / n[:, 0]
        out[first:last, -1] = np.log1p(words.counts()) / 4
    return out


def metadata_features(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Hashed language, source and length class of each page."""
    out = np.zeros((len(lang), META_BUCKETS), np.float32)
    length = np.log1p(np.maximum(np.nan_to_num(n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False)), 0)).astype(int)
    for row, (a, b, c) in enumerate(zip(lang.to_pylist(), source.to_pylist(), length.tolist())):
        for value in (f"lang {a}", f"source {b}", f"length {c}", f"both {a} {b}"):
            out[row, zlib.crc32(value.encode()) * META_BUCKETS >> 32] = 1
    return out


class View(NamedTuple):
    """Logistic model of one view; ``scale`` and ``shift`` calibrate its log-odds."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.scale * (features @ self.weights[:-1] + self.weights[-1]) + self.shift, -20, 20)


class Model(NamedTuple):
    content: View
    metadata: View
    threshold: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 8) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - labels) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def _calibrated(weights: np.ndarray, features: np.ndarray, labels: np.ndarray) -> View:
    raw = View(weights).odds(features)[:, None].astype(np.float32)
    scale, shift = _fit(raw, labels, ridge=0.1)
    return View(weights, max(float(scale), 0.0), float(shift))


def co_train(
    views: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    pool: tuple[np.ndarray, np.ndarray],
    rounds: int = 3,
    taught: int = 300,
    recall: float = 0.99,
    seed: int = 11,
) -> Model | None:
    """Both views fitted on four fifths of the labels and on what they teach each other.

    A round takes from each view at most ``taught`` pool documents of each class
    that it gives at least 95 %.  The threshold keeps the share ``recall`` of the
    good held-out documents.  With under ten labels of a class there is no model.
    """
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    order = np.random.default_rng(seed).permutation(len(labels))
    held, fit = order[: len(order) // 5], order[len(order) // 5 :]
    lessons = [[(view[fit], labels[fit])] for view in views]
    unused = np.ones(len(pool[0]), dtype=bool)
    for _ in range(rounds):
        weights = [_fit(np.vstack([x for x, _ in parts]), np.concatenate([y for _, y in parts])) for parts in lessons]
        for own, other in ((0, 1), (1, 0)):
            sure = _sigmoid(View(weights[own]).odds(pool[own])) if len(pool[own]) else np.empty(0)
            for label, certainty in ((1.0, sure), (0.0, 1 - sure)):
                chosen = np.flatnonzero(unused & (certainty >= 0.95))
                chosen = chosen[np.argsort(-certainty[chosen], kind="stable")][:taught]
                unused[chosen] = False
                lessons[other].append((pool[other][chosen], np.full(len(chosen), label)))
    weights = [_fit(np.vstack([x for x, _ in parts]), np.concatenate([y for _, y in parts])) for parts in lessons]
    content, metadata = (_calibrated(w, v[held], labels[held]) for w, v in zip(weights, views))
    good = np.sort(_sigmoid((content.odds(views[0][held]) + metadata.odds(views[1][held])) / 2)[labels[held] == 1])
    return Model(content, metadata, min(0.5, float(good[int((1 - recall) * len(good))])) if len(good) else 0.0)


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return content_features(batch.column(1)), metadata_features(*batch.columns[2:5])


def _columns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("double")
    )


def train_on(docs: DataFrame, labels: DataFrame, label_rows: int, pool_rows: int, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """A model from at most ``label_rows`` labelled and ``pool_rows`` other documents, chosen by hash.

    ``labels`` has the id and ``quality`` (0 or 1); rows without either are not used.
    """
    first = lambda df, n: df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    known = known.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    others = docs.select(F.col(id_col).cast("long").alias("doc_id")).dropna().distinct().join(known, "doc_id", "left_anti")
    chosen = first(known, label_rows).union(first(others, pool_rows).withColumn("label", F.lit(-1.0)))
    chosen = stored(chosen, run_dir(docs.sparkSession, "quality_training"))

    def run(batches):
        for batch in batches:
            content, metadata = _features(batch)
            as_bytes = lambda view: pa.array([row.tobytes() for row in view], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(5), as_bytes(content), as_bytes(metadata)], ["label", "content", "metadata"])

    texts = _columns(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")  # bounded by the two limits
    rows = texts.mapInArrow(run, "label double, content binary, metadata binary").toArrow()
    label = rows["label"].to_numpy()
    matrix = lambda name, width: np.frombuffer(b"".join(rows[name].to_pylist()), np.float32).reshape(-1, width)
    views = (matrix("content", WORD_BUCKETS + 10), matrix("metadata", META_BUCKETS))
    return co_train(tuple(v[label >= 0] for v in views), label[label >= 0], tuple(v[label < 0] for v in views))


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, content_score, metadata_score, score, kept) for every row of ``docs``.

    Scores are probabilities of good quality.  ``docs`` needs ``lang``,
    ``source`` and ``n_chars``, which may be null.  Null texts are empty texts.
    Without a model every score is null and every row is kept.
    """

    def run(batches):
        for batch in batches:
            if model is None:
                none = pa.nulls(len(batch), pa.float64())
                scores, kept = [none, none, none], pa.array(np.ones(len(batch), bool))
            else:
                content, metadata = _features(batch)
                odds = [model.content.odds(content), model.metadata.odds(metadata)]
                scores = [_sigmoid(o) for o in (*odds, (odds[0] + odds[1]) / 2)]
                kept = pa.array(scores[2] >= model.threshold)
                scores = [pa.array(s.astype(np.float64)) for s in scores]
            yield pa.RecordBatch.from_arrays([batch.column(0), *scores, kept], ["doc_id", "content_score", "metadata_score", "score", "kept"])

    schema = "doc_id long, content_score double, metadata_score double, score double, kept boolean"
    return _columns(docs, id_col, text_col).mapInArrow(run, schema)

"""Passwords, keys and tokens in texts, judged by a small character network.

Patterns find the well-known forms, which are always reported.  Every other
token that could be a secret (long, with a digit) goes with its surroundings
through a one-layer convolutional network, which slides over the whole token;
its highest score counts.  The network is trained on labelled
findings: the pattern findings of the corpus against ordinary long tokens.  Its
scores are calibrated on held-out findings, and the threshold is the highest
one that still recalls the wanted share of the held-out secrets.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.session import run_dir

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A token with a digit among its first characters or later, and at least 16 in all.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")

# At each place the network reads this many characters of the token and on either side.
TOKEN, CONTEXT = 32, 16
READ = TOKEN + 2 * CONTEXT
# Places that are scored together, and characters of a finding that training may hold.
PLACES, LEARNT = 4096, 512
ALPHABET, WIDTH, FILTERS = 128, 5, 24


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    value: int  # where the secret itself begins


def pattern_spans(text: str) -> list[Span]:
    """The well-known forms; spans are code points, the end is exclusive."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [Span(*m.span(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [Span(*m.span(), "access", m.start()) for m in ACCESS.finditer(text)]
    return found + [Span(*m.span(), "hex", m.start()) for m in HEX.finditer(text)]


def other_candidates(text: str, known: list[Span]) -> list[Span]:
    """Tokens that could be secrets and touch no known span."""
    found = [Span(*m.span(), "learned", m.start()) for m in CANDIDATE.finditer(text)]
    if not known or not found:
        return found
    known = sorted(known)
    starts, reach = np.array([s.start for s in known]), np.maximum.accumulate([s.end for s in known])
    before = np.searchsorted(starts, [s.end for s in found]) - 1
    return [s for s, k in zip(found, before) if k < 0 or reach[k] <= s.start]


def passage(text: str, span: Span) -> str:
    """The whole token between its surroundings, filled up so that the last place begins within the token's end."""
    before, after = text[max(0, span.value - CONTEXT) : span.value], text[span.end : span.end + CONTEXT]
    return (before.rjust(CONTEXT) + text[span.value : span.end] + after.ljust(2 * CONTEXT)).ljust(READ)


def _codes(passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all passages in a row, with one code for everything outside ASCII, and where each ends."""
    codes = np.frombuffer("".join(passages).encode("utf-32-le"), "<u4")
    return np.minimum(codes, ALPHABET - 1).astype(np.uint8), np.cumsum([len(p) for p in passages])


class Network(NamedTuple):
    """Convolution over characters, maximum over places, logistic output.

    ``filters`` has a weight for each place in the filter's width and character.
    ``scale`` and ``shift`` calibrate the output to a probability.
    """

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _convolved(self, codes):
        places = codes.shape[-1] - WIDTH + 1
        return sum(self.filters[k][codes[..., k : k + places]] for k in range(WIDTH)) + self.bias

    def _maxima(self, codes):
        total = self._convolved(codes)
        best = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, best[:, None], axis=1)[:, 0], 0), best

    def output(self, passages: list[str]) -> np.ndarray:
        """The highest output over all places of each passage."""
        codes, ends = _codes(passages)
        highest = np.full(len(passages), -np.inf)
        for first in range(0, len(codes) - READ + 1, PLACES):
            top, width = self._convolved(codes[first : first + PLACES + READ - 1]), 1
            while width < READ - WIDTH + 1:  # maxima over ever more places, up to those read at once
                step = min(width, READ - WIDTH + 1 - width)
                top, width = np.maximum(top[:-step], top[step:]), width + step
            place = np.arange(first, first + len(top))
            of = np.searchsorted(ends, place, side="right")
            within = place + READ <= ends[of]
            np.maximum.at(highest, of[within], np.maximum(top[within], 0) @ self.weights + self.offset)
        return highest

    def probability(self, passages: list[str]) -> np.ndarray:
        return _logistic(self.scale * self.output(passages) + self.shift)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(passages: list[str], secret: list[bool], recall: float = 0.98, epochs: int = 8, seed: int = 7) -> Network | None:
    """Fit on four fifths of the findings, calibrate and set the threshold on the rest.

    Each epoch reads long findings at another place, chosen at random.  Every
    secret also comes in the surroundings of an ordinary token, and behind one as
    at the end of a path.
    Without at least ten findings of either label there is no network.
    """
    labels = np.array(secret, dtype=float)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    rng = np.random.default_rng(seed)
    ordinary = [p for p, y in zip(passages, secret) if not y]
    secrets = [p[CONTEXT:] for p, y in zip(passages, secret) if y]
    other = lambda: ordinary[rng.integers(len(ordinary))]
    passages = passages + [other()[:CONTEXT] + p for p in secrets]
    passages += [other()[: -2 * CONTEXT][1 - TOKEN :] + "/=_-"[rng.integers(4)] + p for p in secrets]
    labels = np.append(labels, np.ones(len(passages) - len(labels)))
    # All passages of one token are on the same side, so that held-out secrets are new to the network.
    _, token = np.unique([p[CONTEXT : 2 * CONTEXT] for p in passages[: len(secret)]] + 2 * [p[:CONTEXT] for p in secrets], return_inverse=True)
    part = rng.permutation(token.max() + 1)[token] * 5 <= token.max()
    held, fit = np.flatnonzero(part), np.flatnonzero(~part)
    codes, ends = _codes(passages)
    sizes = np.diff(ends, prepend=0)
    filters = rng.normal(0, 0.1, (WIDTH, ALPHABET, FILTERS))
    bias, weights, offset = np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0
    for epoch in range(epochs):
        rate = 0.5 / (1 + epoch)
        for rows in np.array_split(rng.permutation(fit), len(fit) // 32 + 1):
            net = Network(filters, bias, weights, offset)
            read = codes[(ends[rows] - rng.integers(READ, sizes[rows] + 1))[:, None] + np.arange(READ)]
            top, best = net._maxima(read)
            error = (_logistic(top @ weights + offset) - labels[rows]) / len(rows)
            back = error[:, None] * weights * (top > 0)
            weights, offset = weights - rate * (top.T @ error), offset - rate * error.sum()
            bias = bias - rate * back.sum(axis=0)
            for k in range(WIDTH):
                np.add.at(filters[k], (np.take_along_axis(read, best + k, axis=1), np.arange(FILTERS)), -rate * back)
    net = Network(filters, bias, weights, offset)
    raw, truth, scale, shift = net.output([passages[i] for i in held]), labels[held], 1.0, 0.0
    for _ in range(200):
        error = _logistic(scale * raw + shift) - truth
        scale, shift = scale - 0.1 * (error * raw).mean() - 0.001 * scale, shift - 0.1 * error.mean()
    net = net._replace(scale=max(scale, 1e-3), shift=shift)
    # The share is recalled of secrets as found, in other surroundings and behind other tokens.
    way = np.repeat([0, 1, 2], [len(secret), len(secrets), len(secrets)])[held]
    known = [np.sort(_logistic(net.scale * raw[(truth == 1) & (way == k)] + net.shift)) for k in range(3)]
    lowest = min((scores[int((1 - recall) * len(scores))] for scores in known if len(scores)), default=0.5)
    return net._replace(threshold=float(lowest))


def _learnt(text: str, span: Span) -> str:
    """A finding's passage; of a very long one, a stretch at a place chosen by hash."""
    whole = passage(text, span)
    first = zlib.crc32(whole.encode()) % max(1, len(whole) - LEARNT + 1)
    return whole[first : first + LEARNT]


def labelled_findings(docs: DataFrame, rows: int, text_col: str = "text") -> tuple[list[str], list[bool]]:
    """At most ``rows`` passages of either label, chosen by hash from all texts.

    Each finding also comes without its surroundings, so that the network does
    not rest on the words that the patterns look for.
    """

    def run(batches):
        for batch in batches:
            out = set()
            for text in batch.column(0).to_pylist():
                known = pattern_spans(text)
                for secret, spans in ((True, known), (False, other_candidates(text, known))):
                    for s in spans:
                        alone = text[s.value : s.end]
                        out |= {(_learnt(text, s), secret), (_learnt(alone, Span(0, len(alone), s.kind, 0)), secret)}
            out = sorted(out)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in out], pa.string()), pa.array([y for _, y in out], pa.bool_())], ["text", "secret"])

    found = docs.where(F.col(text_col).rlike("[0-9]")).select(F.col(text_col).alias("text")).mapInArrow(run, "text string, secret boolean")
    found = stored(found, run_dir(docs.sparkSession, "secret_findings"))
    pick = lambda label: found.where(F.col("secret") == label).orderBy(F.xxhash64("text"), "text").limit(rows)
    chosen = pick(True).union(pick(False)).collect()
    return [r.text for r in chosen], [r.secret for r in chosen]


def scan_secrets(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row: spans of secrets by start, then kind.

    A span is (kind, start, end) in code points of the whole text.  Null and
    empty texts have none.  Without a network only patterns are used.  Other
    columns are not read.
    """

    def run(batches):
        for batch in batches:
            spans, asked, passages = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                known = pattern_spans(text)
                spans.append(known)
                if network:
                    for span in other_candidates(text, known):
                        asked.append((row, span))
                        passages.append(passage(text, span))
            if passages:
                for (row, span), p in zip(asked, network.probability(passages)):
                    if p >= network.threshold:
                        spans[row].append(span)
            out = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in sorted(row, key=lambda s: (s.start, KINDS.index(s.kind)))] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(kind))], ["doc_id", "spans"])

    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")

"""Words of whole text columns as 64-bit hashes, computed on Arrow batches with NumPy.

A word is a maximal run of word bytes of the UTF-8 text, with A-Z folded to
a-z.  Equal words have equal hashes; different words collide with a chance of
about 2**-64, which the callers treat as never.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once.  Each byte takes some dozens in arrays, which a worker process keeps once it has had them.
BLOCK_BYTES = 1 << 18


def _word_bytes(separators) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Everything but white space: [^\x20\x09-\x0D]
NON_SPACE = _word_bytes([0x20, *range(0x09, 0x0E)])
# ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = _word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
ALPHANUMERIC[0x41:0x5B] = True  # capitals are folded before they are tested


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[0x41:0x5B] = _EXACT_VALUES[0x61:0x7B]


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def rising(base):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return rising(_BASE), rising(_BASE_INVERSE)


class Texts(NamedTuple):
    """UTF-8 bytes of a text column and where each row's text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Rows of an Arrow string column; null is the empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])


class Words(NamedTuple):
    """Hash, first byte and byte after the last of every word, and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def _word_spans(data: np.ndarray, breaks: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; no word runs over a position in ``breaks``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    first[breaks] = inside[breaks + 1]
    last[breaks - 1] = inside[breaks]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """All words of all rows, in order, a block of text at a time."""
    data, offsets = texts
    hashes, starts, ends, at = [], [], [], 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        while stop < len(data) and word_bytes[data[stop]]:  # blocks end between two words
            more = np.flatnonzero(~word_bytes[data[stop : stop + BLOCK_BYTES]])
            stop = stop + int(more[0]) if len(more) else min(stop + BLOCK_BYTES, len(data))
        block = data[at:stop]
        low, high = np.searchsorted(offsets, [at, stop])
        first, end = _word_spans(block, offsets[low:high] - at, word_bytes)
        size = BLOCK_BYTES << max(0, (len(block) - 1) // BLOCK_BYTES).bit_length()
        power, inverse = _powers(size)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=total[1:])
        hashes.append(mix((total[end] - total[first]) * inverse[np.minimum(first, size - 1)]))
        starts.append(first + at)
        ends.append(end + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, offsets))


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and each row's range of them.

    A row with fewer words, but not none, has one run: all its words.
    """
    w, rows = words.hashes, words.rows
    counts = words.counts()
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    ranges = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(ranges[-1], dtype=np.uint64)
    for length in range(1, size + 1):  # rows of fewer words first
        chosen = counts >= size if length == size else counts == length
        if not chosen.any():
            continue
        total = w[: len(w) - length + 1] + np.uint64(length)
        for k in range(1, length):
            total *= np.uint64(_BASE)
            total += w[k : len(w) - length + 1 + k]
        begin = np.repeat(rows[:-1][chosen] - ranges[:-1][chosen], runs[chosen])
        to = np.flatnonzero(np.repeat(chosen, runs))
        out[to] = total[begin + to]
    return mix(out), ranges


def row_sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sum of each row's range of unsigned values, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[ranges[1:]] - total[ranges[:-1]]


def sequence_ids(words: Words) -> np.ndarray:
    """One hash per row of its whole word sequence."""
    place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], words.counts())
    each = mix(words.hashes + place.astype(np.uint64) * np.uint64(_BASE))
    return mix(row_sums(each, words.rows) + words.counts().astype(np.uint64))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as an Arrow column of Spark's long type."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def row_blocks(texts: Texts):
    """Row ranges of at most ``BLOCK_BYTES`` of text, or of one longer row."""
    row, last = 0, len(texts.offsets) - 1
    while row < last:
        stop = int(np.searchsorted(texts.offsets, texts.offsets[row] + BLOCK_BYTES, side="right")) - 1
        yield row, (row := max(row + 1, min(stop, last)))


def substring_hasher(data: np.ndarray):
    """Function from starts and ends within ``data`` to hashes of those bytes, letters as they are."""
    size = BLOCK_BYTES << max(0, (len(data) - 1) // BLOCK_BYTES).bit_length()
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_EXACT_VALUES[data] * power[: len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[np.minimum(starts, size - 1)])

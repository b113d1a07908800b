"""Documents packed into training sequences of a fixed length, with little waste.

How well pieces can be combined depends on their lengths alone, and there are
at most as many lengths as a sequence has tokens.  The plan is therefore made
from the table of counts by length, whatever the size of the corpus: bin
completion takes the largest remaining length, lists the undominated fillings
of the room beside it, and uses the chosen one as often as the counts allow, or
once.  Branches whose waste cannot beat the best plan so far are cut; the first
plan takes the best-fitting choice everywhere.  Pieces then find their places by their rank within their
length, in one distributed pass.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.session import run_dir

logger = logging.getLogger(__name__)

# Rows of one length that one task may rank.
RANKED_ROWS = 100_000
CACHED_WORDS = 700_000
# Letters up to here have one form only and one lower case each.
LATIN_END = 0x130


class WordEncoder:
    """Token ids, as little-endian 32-bit numbers, of a byte-level tokenizer that
    folds case, drops white space and parts letters from punctuation.

    Such a tokenizer encodes a word alike wherever it stands, so each word is
    encoded once and then looked up.  Plain Latin words need no normalisation
    and go straight to the tokenizer's model.  The cache is emptied when it is
    full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(128, LATIN_END)}

    def _learn(self, words: set[str]) -> None:
        known, later = self.known, []
        for word in (".", ",", *words):
            # A full stop or comma after a letter is a token of its own.
            stem = word[:-1] if word[-1] in ".," and word[-2:-1].isalpha() else word
            if stem.isalpha() and (stem.isascii() or ord(max(stem)) < LATIN_END):
                folded = stem.lower()
                ids = known.get(folded)
                if ids is None:
                    spelt = folded if folded.isascii() else folded.translate(self.letters)
                    ids = known[folded] = np.array([t.id for t in self.model.tokenize(spelt)], "<u4").tobytes()
                known[word] = ids if stem is word else ids + known[word[-1]]
            elif word not in known:
                later.append(word)
                if word in (".", ","):
                    known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        for word, encoded in zip(later, self.tokenizer.encode_batch_fast(later, add_special_tokens=False)):
            known[word] = np.array(encoded.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) + len(new) > CACHED_WORDS:
                    self.known = {"": b""}
                    new = set(words).difference(self.known)
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): token runs of at most ``capacity``, each document closed by ``end_id``."""

    def run(batches):
        encoder, end = WordEncoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for row, ids in enumerate(encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Pieces:
    """Pieces still to be placed, by length; bit x of ``mask`` says whether any of length x are left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.n, self.mask, self.total, self.alone, self.capacity = [0] * (capacity + 1), 0, 0, 0, capacity
        self.take(counts.items(), -1)

    def take(self, uses: Iterable[tuple[int, int]], times: int) -> None:
        """Take the pieces of ``times`` sequences with these (length, number); negative times puts them back."""
        for x, k in uses:
            self.n[x] -= k * times
            self.total -= x * k * times
            if 2 * x > self.capacity:
                self.alone -= k * times
            self.mask = self.mask | 1 << x if self.n[x] else self.mask & ~(1 << x)

    def least(self) -> int:
        """Fewest sequences that could hold all that is left."""
        return max(-(-self.total // self.capacity), self.alone)


def _sums(mask: int, most: int) -> int:
    """Bit s says whether lengths of ``mask``, each as often as wanted, can add up to s."""
    every, sums, small = (1 << most + 1) - 1, 1, mask & -mask
    while mask:
        x = (mask & -mask).bit_length() - 1
        mask &= mask - 1
        while x <= most:
            sums, x = (sums | sums << x) & every, 2 * x
        if sums | small - 1 == every:
            break
    return sums


def _is_dominated(uses: tuple[tuple[int, int], ...], waste: int, unused: int) -> bool:
    """Whether an unused piece could take the place of some of these, with room for them, and leave no more waste."""
    one = several = 0  # bits: lengths that one of the pieces, or several together, have
    for x, k in uses:
        for _ in range(k):
            several |= (one | several) << x
            one |= 1 << x
    fits, done = several, 0
    if waste:
        fits |= one << 1 | several << 1
        while done < waste - 1:
            step = min(done + 1, waste - 1 - done)
            fits, done = fits | fits << step, done + step
    return bool(fits & unused)


def fillings(pieces: Pieces, tries: int = 2000) -> Iterator[tuple[int, tuple[tuple[int, int], ...]]]:
    """(waste, ((length, number), ...)): undominated fillings around a largest piece, least waste first.

    Made one by one as they are asked for, of any number of pieces.  After
    ``tries`` partial fillings only the best-fit one follows.
    """
    n, largest = pieces.n.copy(), pieces.mask.bit_length() - 1
    n[largest] -= 1
    room = pieces.capacity - largest
    mask = pieces.mask & ((1 << room + 1) - 1) & (-1 if n[largest] else ~(1 << largest))
    upto = list(accumulate(map(mul, n, range(room + 1))))
    sums, left = _sums(mask, room), tries
    mirrored = int(f"{mask:b}"[::-1], 2) << room + 1 - mask.bit_length()

    def two(total: int, below: int) -> Iterator[tuple[tuple[int, int], ...]]:
        nonlocal left
        large = mask & mirrored >> room - total & ((1 << min(below, total)) - 1) & -(1 << (total + 1) // 2)
        while large and left > 0:
            x = large.bit_length() - 1
            large ^= 1 << x
            left -= 1
            if 2 * x != total:
                yield ((x, 1), (total - x, 1))
            elif n[x] > 1:
                yield ((x, 2),)

    def more(total: int, below: int, least: int) -> Iterator[tuple[tuple[int, int], ...]]:
        """At least so many pieces, all shorter than ``below``."""
        nonlocal left
        fit = mask & ((1 << min(below, total + 1)) - 1)
        while fit and left > 0:
            x = fit.bit_length() - 1
            if upto[x] < total:
                return
            fit ^= 1 << x
            for k in range(min(n[x], total // x), 0, -1):
                left -= 1
                rest = total - k * x
                if not rest:
                    if k >= least:
                        yield ((x, k),)
                elif sums >> rest & 1:
                    for others in more(rest, x, least - k):
                        yield ((x, k), *others)

    def exactly(total: int) -> Iterator[tuple[tuple[int, int], ...]]:
        """Lengths that add up to ``total``: few and large ones first, as small pieces fit anywhere later."""
        nonlocal left
        if mask >> total & 1:
            yield ((total, 1),)
        yield from two(total, total)
        fit = mask & ((1 << total) - 1)
        while fit and left > 0 and 3 * (x := fit.bit_length() - 1) >= total:
            fit ^= 1 << x
            left -= 1
            if n[x] > 2 and 3 * x == total:
                yield ((x, 3),)
            if n[x] > 1 and 0 < total - 2 * x < x and mask >> total - 2 * x & 1:
                yield ((x, 2), (total - 2 * x, 1))
            for others in two(total - x, x):
                yield ((x, 1), *others)
        yield from more(total, total, 4)

    def whole(uses: tuple[tuple[int, int], ...]) -> tuple[tuple[int, int], ...]:
        again = uses[0][1] if uses and uses[0][0] == largest else 0
        return ((largest, again + 1), *uses[again > 0 :])

    if not mask:
        yield room, ((largest, 1),)
        return
    for waste in range(room):
        if sums >> room - waste & 1:
            for uses in exactly(room - waste):
                used_up = sum(1 << x for x, k in uses if n[x] == k)
                if not _is_dominated(uses, waste, mask & ~used_up):
                    yield waste, whole(uses)
        if left <= 0:
            break
    else:
        return
    best_fit, rest = [], room
    while fit := mask & ((1 << rest + 1) - 1):
        x = fit.bit_length() - 1
        best_fit.append((x, min(n[x], rest // x)))
        rest -= x * best_fit[-1][1]
        mask &= (1 << x) - 1
    yield rest, whole(tuple(best_fit))


def plan_sequences(counts: dict[int, int], capacity: int, effort: int = 4000) -> list[tuple[int, dict[int, int]]]:
    """(times, pieces by length): how many sequences to fill in which way, in as few sequences as found.

    The search is complete: it ends when no plan can be better than the best
    one.  If that takes more than ``effort`` steps beyond the first plan, it
    stops and logs how far the best one is from the lower bound at most.
    """
    left = Pieces(counts, capacity)
    everything, least = left.total, left.least()
    best, fewest, used, steps = [], math.inf, 0, 0
    path: list[tuple[int, tuple[tuple[int, int], ...]]] = []

    def ways() -> Iterator[tuple[int, tuple[tuple[int, int], ...]]]:
        wasted = used * capacity - (everything - left.total)
        for waste, uses in fillings(left):
            if wasted + waste > (fewest - 1) * capacity - everything:
                return  # later fillings waste more
            times = min(left.n[x] // k for x, k in uses)
            yield times, uses
            if times > 1:
                yield 1, uses

    open_nodes = [ways()] if everything else []
    while open_nodes and fewest > least:
        if fewest < math.inf:
            steps += 1
            if steps > effort:
                logger.warning("%d sequences planned, at most %d more than needed; the search ended after %d steps", fewest, fewest - least, effort)
                break
        way = next(open_nodes[-1], None)
        if way:
            times, uses = way
            left.take(uses, times)
            path.append(way)
            used += times
            if used + left.least() < fewest:
                if left.mask:
                    open_nodes.append(ways())
                    continue
                best, fewest = path.copy(), used
        else:
            open_nodes.pop()
            if not path:
                break
        times, uses = path.pop()
        left.take(uses, -times)
        used -= times
    return [(times, dict(uses)) for times, uses in best]


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """(length, first rank, rank after the last, uses, first sequence, offset) for every length of every filling."""
    rank, sequence, out = Counter(), 0, []
    for times, uses in plan:
        offset = 0
        for length, n in uses.items():
            out.append((length, rank[length], rank[length] + times * n, n, sequence, offset))
            rank[length] += times * n
            offset += n * length
        sequence += times
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row.

    Documents are encoded whole and closed by ``end_id``; only those longer than
    ``capacity`` are cut.  ``start`` counts the document's tokens before the
    piece, ``offset`` those before it in its sequence.  Null and empty texts are
    the end token alone.  Repeated rows and rows without an id are packed like
    all others.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    pieces = stored(cut_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col), f"{folder}/pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = _places(plan_sequences(counts, capacity))
    places = spark.createDataFrame(places, "length long, low long, high long, uses long, sequence long, place long")

    buckets = sum(counts.values()) // RANKED_ROWS + 1
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy("length", "bucket").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = bucketed.withColumn("number", F.row_number().over(within) - 1).join(sizes.drop("count"), ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("number") + F.col("before"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= low and rank < high")
    nth = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("uses"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("uses") * F.col("length")).alias("offset"),
    )

"""Lines that stand, equal or with a few edits, earlier in the corpus are removed.

Short lines are removed only as headers and footers: sentences that many
documents begin or end with.  Brackets, keywords and refrains stay.  Two lines within ``max_edits`` byte edits have one of ``max_edits + 1`` segments
in common, at nearly the same place.  Each distinct line is cut into segments
and looked up at the places where the segment of a line of its own or a smaller
length could stand.  Lines that meet in a segment are compared by a banded
bit-parallel edit distance, many pairs at a time.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.llm.graphs import free_name, stored
from cohortlens.llm.words import Texts, mix, row_blocks, signed, substring_hasher
from cohortlens.session import run_dir

# Bytes that one step of the comparison may hold.
COMPARED_BYTES = 1 << 24
# Size of the bit table that tells which lines' texts are needed: 8 MB for any
# corpus.  A fuller table lets more lines through, to be dropped in a join.
WANTED_BITS = 1 << 26
# A header or footer is a sentence: at least three words, or letters of a script
# without spaces, then a mark that ends it.  Signs of code do not occur.
SENTENCE = re.compile(r"[^={}<>;()\[\]_#$\\]*(\w\W+\w+\W+\w|[^\W\x00-\u2fff]{4})[^={}<>;()\[\]_#$\\]*[.!?。！？]\s*")


def _lines(texts: Texts, first: int, last: int, min_bytes: int):
    """(data, row, number, start, end) of the lines of some rows that are long enough to count."""
    offsets = texts.offsets[first : last + 1]
    data = texts.data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    row = np.concatenate([np.arange(last - first), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    ends = np.sort(ends)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    long = ends - starts >= min_bytes
    return data, row[long], number[long], starts[long], ends[long]


def _filled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether lines hold more than white space."""
    seen = np.append(0, np.cumsum(data > 32))
    return seen[ends] > seen[starts]


def _headers_and_footers(data: np.ndarray, row: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether lines are short sentences and the first or last of their row, blank lines aside."""
    filled = np.flatnonzero(_filled(data, starts, ends))
    change = row[filled][1:] != row[filled][:-1]
    found = np.zeros(len(row), dtype=bool)
    if len(filled):
        for k in np.union1d(filled[np.append(True, change)], filled[np.append(change, True)]):
            if ends[k] - starts[k] < min_bytes:
                found[k] = bool(SENTENCE.fullmatch(data[starts[k] : ends[k]].tobytes().decode("utf-8", "replace")))
    return found


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines of these numbers; null stays null."""

    def left(text, lines):
        if text is None or lines is None:
            return text
        gone = set(lines.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([left(*row) for row in zip(text, lines)], dtype=object)


# Else a filter on the new texts would cut them a second time, in Python workers of its own.
_without_lines = _without_lines.asNondeterministic()


def _segment(length, segments: int, i: int):
    """Start and length of segment ``i`` of a line of ``length`` bytes."""
    short, longer = length // segments, length % segments
    return i * short + np.maximum(0, i - (segments - longer)), short + (i >= segments - longer)


def _segment_keys(hashes, starts, lengths, max_edits: int):
    """(line, key, own): keys of a line's own segments and of the places where others' could stand."""
    segments, line = max_edits + 1, np.arange(len(starts))
    for less in range(max_edits + 1):
        for i in range(segments):
            at, size = _segment(lengths - less, segments, i)
            low = max(-i, less - (max_edits - i))
            high = min(i, less + (max_edits - i))
            for shift in range(low, high + 1):
                fits = (at + shift >= 0) & (at + shift + size <= lengths)
                begin = starts[fits] + at[fits] + shift
                place = (lengths[fits] - less).astype(np.uint64) * np.uint64(segments) + np.uint64(i)
                yield line[fits], mix(hashes(begin, begin + size[fits]) + mix(place)), less == 0 and shift == 0


def _shared_keys(batches):
    """Distinct (key, line) rows of the keys that several lines have, one of them as its own segment.

    Rows come sorted by key, own segments first.  The first and the last key of
    a partition may have rows in another one too, so their rows stay.
    """
    held = [np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]
    owned = several = np.True_  # of the held row's key; unknown at the start, so assumed
    for batch in batches:
        now = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if not len(now[0]):
            continue
        key, probe, line = (np.concatenate(pair) for pair in zip(held, now))
        new = np.append(True, (key[1:] != key[:-1]) | (probe[1:] != probe[:-1]) | (line[1:] != line[:-1]))
        key, probe, line = key[new], probe[new], line[new]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        with_own, shared = ~probe[starts], sizes > 1
        with_own[0] |= owned
        shared[0] |= several
        keep = np.repeat(with_own & shared, sizes)[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(key[:-1][keep]), pa.array(line[:-1][keep])], ["key", "line_id"])
        held, owned, several = [key[-1:], probe[-1:], line[-1:]], with_own[-1], shared[-1]
    if len(held[0]) and owned:
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[2])], ["key", "line_id"])


def _are_close(texts: list[np.ndarray], a: np.ndarray, b: np.ndarray, max_edits: int) -> np.ndarray:
    """Whether lines ``a[k]`` and ``b[k]`` are within ``max_edits`` edits, for all k together.

    Bit d of ``reach[e]`` says that the first j bytes of b and the first
    j + d - max_edits bytes of a are at most e edits apart.
    """
    sizes = np.array([len(t) for t in texts])
    close = np.zeros(len(a), dtype=bool)
    near = np.flatnonzero(np.abs(sizes[a] - sizes[b]) <= max_edits)
    near = near[np.argsort(sizes[b[near]], kind="stable")]
    while len(near):
        count = max(1, int(COMPARED_BYTES // (2 * sizes[b[near[min(len(near), 4096) - 1]]] + 64)))
        pairs, near = near[: min(count, 4096)], near[min(count, 4096) :]
        x, y = a[pairs], b[pairs]
        steps, width = int(sizes[y].max()), 2 * max_edits + 1
        left = np.full((steps + width, len(pairs)), 256, np.uint16)
        right = np.full((steps, len(pairs)), 257, np.uint16)
        for k, (i, j) in enumerate(zip(x, y)):
            left[max_edits : max_edits + len(texts[i]), k] = texts[i]
            right[: len(texts[j]), k] = texts[j]
        bits = np.array([1 << d for d in range(width)], np.uint32)
        mask = np.uint32((1 << width) - 1)
        reach = [np.full(len(pairs), (((1 << (e + 1)) - 1) << max_edits) & int(mask), np.uint32) for e in range(max_edits + 1)]
        final = np.zeros(len(pairs), dtype=bool)
        goal = (np.uint32(1) << (sizes[x] - sizes[y] + max_edits).astype(np.uint32)).astype(np.uint32)
        for j in range(steps):
            equal = np.zeros(len(pairs), np.uint32)
            for d in range(width):
                equal |= (left[j + d] == right[j]) * bits[d]
            before, after = None, None
            for e in range(max_edits + 1):
                now = reach[e] & equal
                if e:
                    now |= before | (before >> np.uint32(1)) | (after << np.uint32(1))
                before, after = reach[e], now & mask
                reach[e] = after
            final |= (sizes[y] == j + 1) & ((reach[-1] & goal) > 0)
            if not reach[-1].any():
                break
        close[pairs] = final
    return close


def _repeats(lines: list[np.ndarray], group: np.ndarray, max_edits: int) -> np.ndarray:
    """Lines with a close one before them in their group; groups are runs, sorted by first place."""
    begin = np.searchsorted(group, group)
    place = np.arange(len(group)) - begin
    found = np.zeros(len(group), dtype=bool)
    for k in range(int(place.max(initial=0))):
        later = np.flatnonzero((place > k) & ~found)
        if not len(later):
            break
        found[later] = _are_close(lines, begin[later] + k, later, max_edits)
    return found


def near_repeats(texts: DataFrame, first: DataFrame, max_edits: int, min_bytes: int, group_lines: int = 1000) -> DataFrame:
    """(line_id): lines that have a close, different line earlier in the corpus.

    ``texts`` has the column ``text``; ``first`` is (line_id, doc, number), the
    first place of each distinct line.  Lines that meet in a very common
    segment are compared in pairs of blocks.
    """

    def keys(batches):
        done = set()
        for batch in batches:
            column = Texts.of(batch.column(0))
            for rows in row_blocks(column):
                data, _, _, starts, ends = _lines(column, *rows, min_bytes)
                hashes = substring_hasher(data)
                ids = hashes(starts, ends)
                new = np.array([i not in done and not done.add(i) for i in ids.tolist()], dtype=bool)
                ids, starts, lengths = ids[new], starts[new], (ends - starts)[new]
                owned = []
                for line, key, own in sorted(_segment_keys(hashes, starts, lengths, max_edits), key=lambda part: not part[2]):
                    if own:
                        owned.append(key)
                    else:  # a line's own segments are not looked up again
                        new = np.all([key != other[line] for other in owned], axis=0)
                        line, key = line[new], key[new]
                    yield pa.RecordBatch.from_arrays([signed(key), pa.array(np.full(len(line), not own)), signed(ids[line])], ["key", "probe", "line_id"])

    def chosen(batches):
        """Texts of the lines whose bit is set: all that met another, and few others."""
        bits, done = wanted.value, set()
        for batch in batches:
            column = Texts.of(batch.column(0))
            for rows in row_blocks(column):
                data, _, _, starts, ends = _lines(column, *rows, min_bytes)
                ids = substring_hasher(data)(starts, ends).view(np.int64)
                place = ids & (WANTED_BITS - 1)
                keep = np.flatnonzero((bits[place >> 6] >> (place & 63)) & 1)
                keep = [k for k in keep if ids[k] not in done and not done.add(ids[k])]
                lines = [data[starts[k] : ends[k]].tobytes() for k in keep]
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(lines, pa.binary())], ["line_id", "line"])

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            group = rest["group"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            if whole:
                yield from judge(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None and len(rest):
            yield from judge(rest)

    def judge(table):
        lines = [np.frombuffer(line, np.uint8) for line in table["line"].to_pylist()]
        found = _repeats(lines, table["group"].to_numpy(), max_edits)
        yield pa.RecordBatch.from_arrays([pa.array(table["line_id"].to_numpy()[found])], ["line_id"])

    spark = texts.sparkSession
    folder = run_dir(spark, "line_dedup")
    # One shuffle brings equal keys together, however many lines have them: ranges
    # over (key, line) also cut through a common key.
    all_keys = texts.select("text").mapInArrow(keys, "key long, probe boolean, line_id long")
    ranges = all_keys.repartitionByRange("key", "probe", "line_id").sortWithinPartitions("key", "probe", "line_id")
    met = stored(ranges.mapInArrow(_shared_keys, "key long, line_id long"), f"{folder}/met")
    sizes = met.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("line_id").alias("x"), F.bit_xor(F.xxhash64("line_id")).alias("y")).where("n > 1")
    # Keys that bring the same lines together are one group.
    groups = sizes.groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") * 2 / group_lines)
    spread = met.join(groups, "key").withColumn("blocks", F.when(F.col("n") > group_lines, blocks).otherwise(1))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("line_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    members = stored(spread.select(group, "line_id"), f"{folder}/members")

    place = F.col("line_id").bitwiseAND(F.lit(WANTED_BITS - 1))
    word = F.shiftright(place, 6).alias("word")
    words = members.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, int(line_id & 63))")).alias("bits")).toPandas()
    bits = np.zeros(WANTED_BITS >> 6, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"]
    wanted = spark.sparkContext.broadcast(bits)
    lines = texts.select("text").mapInArrow(chosen, "line_id long, line binary").dropDuplicates(["line_id"])
    placed = members.join(lines.join(first, "line_id"), "line_id").select("group", "doc", "number", "line_id", "line")
    placed = placed.repartition("group").sortWithinPartitions("group", "doc", "number", "line_id")
    return placed.mapInArrow(compare, "line_id long").distinct()


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_bytes: int = 40,
    min_documents: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text column, and their number as the last column.

    That column is ``removed_lines``, with underscores added if ``docs`` has one
    of that name.

    A line of at least ``min_bytes`` UTF-8 bytes is removed if an equal line, or
    one within ``max_edits`` byte edits, stands earlier: in a document with a
    smaller id, or before it in the same one.  A shorter line is removed only as
    a header or footer: a sentence that at least ``min_documents`` documents
    have as their first or last line; the earliest of them keeps it.  Every row
    stays, its text possibly empty; null texts stay null.  Rows without an id
    come last; equal rows are one document.  Other columns are kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_lines")
    row_id = F.xxhash64(F.col(id_col), F.col(text_col))
    last = F.lit((1 << 63) - 1)
    texts = docs.where(F.length(text_col) > 0)
    texts = texts.select(F.coalesce(F.col(id_col).cast("long"), last).alias("doc"), row_id.alias("row_id"), F.col(text_col).alias("text"))

    def places(batches):
        for batch in batches:
            column = Texts.of(batch.column(2))
            for rows in row_blocks(column):
                data, row, at, starts, ends = _lines(column, *rows, 1)
                long = ends - starts >= min_bytes
                counts = long | _headers_and_footers(data, row, starts, ends, min_bytes)
                row, at, starts, ends, long = row[counts], at[counts], starts[counts], ends[counts], long[counts]
                ids = substring_hasher(data)(starts, ends)
                # A header that is the footer too has the place of the first, so both stay or go.
                _, first, same = np.unique(ids + mix(row.astype(np.uint64)), return_index=True, return_inverse=True)
                number, header = np.where(long, at, at[first[same]]), np.zeros(len(row), bool)
                header[first] = ~long[first]
                of = pa.array(row + rows[0])
                yield pa.RecordBatch.from_arrays(
                    [signed(ids), batch.column(0).take(of), pa.array(number.astype(np.int32)), batch.column(1).take(of)]
                    + [pa.array(at.astype(np.int32)), pa.array(long), pa.array(header.astype(np.int32))],
                    ["line_id", "doc", "number", "row_id", "at", "long", "header"],
                )

    schema = "line_id long, doc long, number int, row_id long, at int, long boolean, header int"
    found = stored(texts.mapInArrow(places, schema), f"{folder}/places")
    short = found.where("not long")
    shared = short.groupBy("line_id").agg(F.sum("header").alias("n")).where(F.col("n") >= min_documents)
    found = found.where("long").union(short.join(shared, "line_id", "left_semi"))
    first = found.groupBy("line_id").agg(F.min(F.struct("doc", "number", "row_id")).alias("first")).select("line_id", "first.*")
    first = stored(first, f"{folder}/first")
    close = near_repeats(texts, first, max_edits, min_bytes).withColumn("close", F.lit(True))
    keep = first.join(close, "line_id", "left").where("close is null").drop("close")
    keep = keep.withColumn("keep", F.lit(True))
    repeated = found.join(keep, ["line_id", "doc", "number", "row_id"], "left").where("keep is null")
    repeated = stored(repeated.groupBy("row_id").agg(F.collect_set("at").alias("_repeated_lines")), f"{folder}/repeated")
    # Names of the caller's columns stay out of the join.
    whole = docs.select(row_id.alias("_row_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    joined = whole.join(repeated.withColumnRenamed("row_id", "_row_id"), "_row_id", "left")
    text, gone = F.col("_row")[text_col], F.col("_repeated_lines")
    new_text = F.when(gone.isNull(), text).otherwise(_without_lines(F.when(gone.isNotNull(), text), gone))
    columns = [new_text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias(free_name(docs, "removed_lines")))

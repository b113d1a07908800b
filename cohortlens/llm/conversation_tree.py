"""What conversations have in common from their first turn on, as a tree of shared beginnings.

A node is a distinct sequence of first turns.  Distinct conversations are sorted
turn by turn and cut into shards of neighbours, so a beginning that many share
needs no shard of its own.  Each shard becomes a double-array trie: with dense
numbers for its turns, the node after turn t of node s is at BASE[s] + t if CHECK
there says s.  Only the beginnings of a shard's first and last conversation can
go on in other shards.  These few nodes are merged over all shards; every other
node is finished where it was found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.graphs import stored
from cohortlens.llm.words import mix
from cohortlens.operators.ranking import running_counts
from cohortlens.session import broadcast_if_small, run_dir

# Comparisons that the search for a place of a node's children may take before it goes to the end of the arrays.
FIT_CHECKS = 1_000_000

NODE_TYPE = (
    "merge boolean, shard long, first_side int, last_side int, key long, parent_key long, parent_conv_id long,"
    " conv_id long, depth int, n_convs long, n_children long, n_leaves long, repeated_bytes long, turn_bytes long, sequence long"
)
NODE_COLUMNS = [field.split()[0] for field in NODE_TYPE.split(",")]


class DoubleArray:
    """BASE and CHECK of a trie; node 0 is the root, and a free place has CHECK -1."""

    def __init__(self, turns: int):
        self.turns, self.end, self.gaps = turns, 1, np.empty(0, np.int64)
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1)
        self.check[0] = 0

    def _reserve(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def add_only_children(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """One child each for several nodes: any free places will do."""
        old, self.gaps = self.gaps[: len(nodes)], self.gaps[len(nodes) :]
        places = np.append(old, np.arange(self.end, self.end + len(nodes) - len(old)))
        self.end += len(nodes) - len(old)
        self._reserve(self.end)
        self.base[nodes], self.check[places] = places - turns, nodes

    def add_children(self, node: int, turns: np.ndarray) -> None:
        """All children of one node, at the first gaps that fit their turns."""
        apart = turns - turns.min()
        self._reserve(self.end + self.turns)
        tries = self.gaps[: FIT_CHECKS // len(turns)]
        fits = np.flatnonzero((self.check[tries[:, None] + apart] < 0).all(axis=1))
        start = int(tries[fits[0]]) if len(fits) else self.end
        self.base[node], self.check[start + apart] = start - turns.min(), node
        end = max(self.end, start + int(apart.max()) + 1)
        gaps = np.append(self.gaps, np.arange(self.end, end))
        self.gaps, self.end = gaps[self.check[gaps] < 0], end

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Where each node leads to by a turn, or -1."""
        places = self.base[nodes] + turns
        inside = (places >= 0) & (places < self.end)
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes) & (places > 0), places, -1)


def _beginning_keys(turns: np.ndarray) -> np.ndarray:
    """One hash for each beginning of a sequence, from none of its turns to all."""
    power = np.cumprod(np.full(len(turns), 0x9E3779B97F4A7C15, np.uint64))
    total = np.append(np.uint64(0), np.cumsum(mix(turns.view(np.uint64)) * power, dtype=np.uint64))
    return mix(total + np.arange(len(total), dtype=np.uint64)).view(np.int64)


def shard_nodes(turns: np.ndarray, sizes: np.ndarray, ends: np.ndarray, conv: np.ndarray, copies: np.ndarray, sequence: np.ndarray) -> dict:
    """Columns of the nodes of one shard.

    Sequence k has the turns ``ends[k]`` to ``ends[k + 1]``; sequences are
    distinct, and those that begin alike are neighbours, the shortest first.
    """
    lengths, (_, numbers) = np.diff(ends), np.unique(turns, return_inverse=True)
    trie = DoubleArray(int(numbers.max(initial=0)) + 1)
    at, going = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), going[:1], copies.sum(keepdims=True), conv.min(keepdims=True))]
    while len(going := going[lengths[going] >= len(levels)]):
        turn = numbers[ends[going] + len(levels) - 1]
        node = at[going]
        first = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1])))
        parents, children = node[first], turn[first]
        runs = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        single = np.diff(np.append(runs, len(parents))) == 1
        for begin, end in zip(runs[~single], np.append(runs, len(parents))[1:][~single]):
            trie.add_children(parents[begin], children[begin:end])
        trie.add_only_children(parents[runs[single]], children[runs[single]])
        at[going] = trie.step(node, turn)
        levels.append((at[going[first]], parents, going[first], np.add.reduceat(copies[going], first), np.minimum.reduceat(conv[going], first)))

    place, above, member, n_convs, conv_id = (np.concatenate(column) for column in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    row = np.zeros(trie.end, np.int64)
    row[place] = np.arange(len(place))
    parent = row[above]
    last_turn = sizes[np.minimum(ends[member] + np.maximum(depth, 1) - 1, max(len(sizes) - 1, 0))] if len(sizes) else np.zeros(len(place), np.int64)
    turn_bytes = np.where(depth > 0, last_turn, 0)

    # Beginnings of the first and the last sequence may go on in other shards.
    key, sides = np.zeros(len(place), np.int64), np.zeros((2, len(place)), bool)
    for side, k in enumerate((0, len(lengths) - 1)):
        walk = [0]
        for number in numbers[ends[k] : ends[k + 1]]:
            walk.append(int(trie.base[walk[-1]]) + int(number))
        key[row[walk]], sides[side, row[walk]] = _beginning_keys(turns[ends[k] : ends[k + 1]]), True
    merge = sides.any(axis=0)

    children = np.bincount(parent[1:][~merge[1:]], minlength=len(place))
    below = np.stack([(children == 0) & ~merge, np.where(merge, 0, (n_convs - 1) * turn_bytes)]).astype(np.int64)
    for level in range(len(levels) - 1, 0, -1):
        rows = slice(*np.searchsorted(depth, [level, level + 1]))
        np.add.at(below[0], parent[rows], below[0, rows])
        np.add.at(below[1], parent[rows], below[1, rows])
    return {
        "merge": pa.array(merge),
        "first_side": pa.array(np.where(sides[0], 0, 1).astype(np.int32)),
        "last_side": pa.array(np.where(sides[1], 1, 0).astype(np.int32)),
        "key": pa.array(key, mask=~merge),
        "parent_key": pa.array(key[parent], mask=~merge[parent] | (depth == 0)),
        "parent_conv_id": pa.array(conv_id[parent], mask=merge[parent]),
        "conv_id": pa.array(conv_id),
        "depth": pa.array(depth.astype(np.int32)),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(children),
        "n_leaves": pa.array(below[0]),
        "repeated_bytes": pa.array(below[1]),
        "turn_bytes": pa.array(turn_bytes),
        "sequence": pa.array(sequence[member], mask=lengths[member] != depth),
    }


def conversation_turns(
    turns: DataFrame, conversations: DataFrame | None, id_col: str, order_col: str, role_col: str, text_col: str
) -> DataFrame:
    """(conv_id, turns, sizes, sequence): hashes and text bytes of each conversation's turns in order, and a hash of all."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(order_col).isNotNull().alias("numbered"), F.col(order_col).alias("number"), F.xxhash64(role, text).alias("content"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(id_col).cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("conv_id", F.col("t.content").alias("turns"), F.col("t.size").alias("sizes"), F.xxhash64("t.content").alias("sequence"))


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes that several shards may hold a part of, from these parts.

    In the order (shard, side, depth) of their first parts, all nodes below a
    node follow it at once, up to its last part.  So sums over everything below
    are differences of running sums, whatever the depth.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "repeated_bytes")]
    nodes = parts.groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("turn_bytes").alias("turn_bytes"),
        F.max("sequence").alias("sequence"), F.min(F.struct("shard", F.col("first_side").alias("side"))).alias("from"),
        F.max(F.struct("shard", F.col("last_side").alias("side"))).alias("to"), *sums,
    )
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = {"leaf": (F.col("n_children") == 0).cast("long"), "repeated": (F.col("n_convs") - 1) * F.col("turn_bytes")}
    nodes = nodes.withColumns(own)
    sides = parts.select("shard", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).distinct().select("*", F.lit(0).alias("leaf"), F.lit(0).alias("repeated"))
    totals = nodes.select("from.*", "leaf", "repeated").union(sides).groupBy("shard", "side").agg(*(F.sum(c).alias(c) for c in own))
    upto = running_counts(totals, [], ["shard", "side"], list(own)).select(F.struct("shard", "side").alias("place"), *(f"{c}_cum" for c in own))
    deeper = Window.partitionBy("from").orderBy(F.desc("depth"))
    nodes = nodes.withColumns({f"{c}_chain": F.sum(c).over(deeper) for c in own})
    for end in ("from", "to"):
        nodes = nodes.join(upto.select(F.col("place").alias(end), *(F.col(f"{c}_cum").alias(f"{c}_{end}") for c in own)), end)
    below = {c: F.col(f"{c}_to") - F.col(f"{c}_from") + F.col(f"{c}_chain") for c in own}
    return nodes.withColumns({"n_leaves": F.col("n_leaves") + below["leaf"], "repeated_bytes": F.col("repeated_bytes") + below["repeated"]})


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_rows: int = 10_000,
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and for each conversation the ``sequence`` that it is.

    Of a node: ``conv_id``, the smallest conversation that begins so, and
    ``depth``, its number of turns, which together identify it;
    ``parent_conv_id``, the same of the node one turn shorter; ``n_convs``,
    conversations that begin so; ``n_children``; in the subtree from it on
    ``n_leaves`` and ``repeated_bytes``, the text bytes of last turns that would
    be read once too often for each further conversation; ``sequence``, if
    conversations end here, else null.

    Turns are equal if role and text are, null being empty.  They are ordered by
    number, null first; equal numbers, repeated rows among them, follow each
    other in an order that depends on their content alone.  Turns without a
    conversation are left out.  ``conversations`` may name some without turns.
    An empty table gives no nodes.  Other columns do not matter.  Of each turn,
    a conversation holds 16 bytes in one row, however long its text.
    """
    folder = run_dir(turns.sparkSession, "conversation_tree")
    whole = stored(conversation_turns(turns, conversations, id_col, order_col, role_col, text_col), f"{folder}/sequences")
    distinct = whole.groupBy("turns", "sizes", "sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    # A number of its own, as few bytes take long here.
    laid = distinct.repartitionByRange(max(1, math.ceil(whole.count() / shard_rows)), "turns").sortWithinPartitions("turns").withColumn("part", F.spark_partition_id().cast("long"))

    def nodes(batches):
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                shard = batch.slice(at, shard_rows)
                lists = shard.column("turns")
                ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
                flat = [c.flatten().to_numpy(zero_copy_only=False) for c in (lists, shard.column("sizes"))]
                found = shard_nodes(*flat, ends, *(shard.column(c).to_numpy() for c in ("conv_id", "copies", "sequence")))
                place = (shard.column("part")[0].as_py() << 32) + number
                found["shard"] = pa.array(np.full(len(found["conv_id"]), place))
                number += 1
                yield pa.RecordBatch.from_arrays([found[c] for c in NODE_COLUMNS], NODE_COLUMNS)

    found = stored(laid.mapInArrow(nodes, NODE_TYPE), f"{folder}/nodes")
    merged = stored(_merged(found.where("merge")), f"{folder}/merged")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "repeated_bytes", "sequence"]
    finished = found.where("not merge and parent_key is null").select(*columns)
    parents = broadcast_if_small(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    under = found.where("not merge and parent_key is not null").drop("parent_conv_id").join(parents, "parent_key").select(*columns)
    shared = merged.join(parents, "parent_key", "left").select(*columns)
    return finished.union(under).union(shared), whole.select(F.col("conv_id").alias(id_col), "sequence")

import random

import numpy as np
import pytest

from cohortlens.llm.conversation_tree import DoubleArray, conversation_tree


def brute_force(conversations):
    """Nodes by walking every beginning of every conversation; ``conversations`` has lists of (role, text)."""
    members, ends = {}, {}
    for conv, turns in sorted(conversations.items()):
        ends.setdefault(tuple(turns), []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: set() for node in members}
    for node in members:
        if node:
            children[node[:-1]].add(node)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        repeated = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not children[n] for n in below)
        parent = members[node[:-1]][0] if node else None
        found.add((convs[0], len(node), parent, len(convs), len(children[node]), leaves, repeated, tuple(ends.get(node, ()))))
    return found


def with_members(nodes, whole):
    convs = {}
    for r in whole.collect():
        convs.setdefault(r.sequence, []).append(r.conv_id)
    return {(*tuple(r)[:-1], tuple(sorted(convs[r.sequence])) if r.sequence is not None else ()) for r in nodes.collect()}


@pytest.mark.parametrize("shard_rows", [10_000, 1, 3, 17])
def test_nodes_equal_brute_force(spark, shard_rows):
    rng = random.Random(shard_rows)
    # Made-up turns: few different ones, so that many conversations begin alike.
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no", "é" * 5, "why?"]))
    conversations = {0: [say() for _ in range(60)]}
    for conv in range(1, 160):
        base = conversations[rng.randrange(conv)]
        conversations[conv] = base[: rng.randint(0, len(base))] + [say() for _ in range(rng.randint(0, 4))]
    rows = [(conv, at, *turn) for conv, turns in conversations.items() for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, whole = conversation_tree(turns, spark.range(160).toDF("conv_id"), shard_rows=shard_rows)
    want = brute_force(conversations)
    assert with_members(nodes, whole) == want and nodes.count() == len(want)


def test_double_array_finds_all_children_and_no_others():
    rng = np.random.default_rng(0)
    trie, children, nodes = DoubleArray(50), {}, [0]
    for _ in range(300):
        node = nodes.pop(0)
        turns = np.sort(rng.choice(50, size=rng.integers(1, 6), replace=False))
        if len(turns) == 1:
            trie.add_only_children(np.array([node]), turns)
        else:
            trie.add_children(node, turns)
        places = trie.step(np.full(len(turns), node), turns)
        children |= {(node, int(t)): int(p) for t, p in zip(turns, places)}
        nodes += places.tolist()
    assert len(set(children.values())) == len(children) and min(children.values()) > 0
    for node in {n for n, _ in children} | set(nodes):
        for turn, place in enumerate(trie.step(np.full(50, node), np.arange(50))):
            assert place == children.get((node, turn), -1)


def test_odd_rows_and_columns(spark):
    rows = [(1, None, None, "first", 1), (1, 0, "user", None, 1), (1, 0, "user", None, 1), (2, None, "", "first", 2), (None, 0, "user", "lost", 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, sequence int")
    nodes, whole = conversation_tree(turns)
    assert with_members(nodes, whole) == brute_force({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})


def test_empty_table_and_long_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes, whole = conversation_tree(spark.createDataFrame([], schema))
    assert nodes.collect() == [] and whole.collect() == []
    long = spark.range(20_000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "cast(id div 2 as string) as text")
    nodes, _ = conversation_tree(long)
    top = nodes.where("depth = 0").first()
    assert nodes.count() == 10_001 and (top.n_convs, top.n_leaves, top.repeated_bytes) == (2, 1, sum(len(str(i)) for i in range(10_000)))

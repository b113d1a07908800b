import random
import re

from cohortlens.llm.benchmark_overlap import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, span):
    """Marks every word of every occurrence of every window of every item."""
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(span, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), len(found), tuple(sorted(found)), bool(hit)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "a1"] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(10, 30))) for i in range(12)] + [(20, "w1 w2, w3"), (21, "solo"), (22, ""), (23, None), (24, "the " * 12)]
    items += [items[0], (30, items[1][1])]
    docs = [(0, None), (1, ""), (2, "solo"), (3, "?!"), (4, "the " * 300), (5, "w1-w2\nw3")]
    for i in range(6, 120):
        parts = [text(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, max(0, len(words) - 5))
            parts += [", ".join(words[start : start + rng.randint(5, 30)]), text(rng.randint(0, 20))]
        docs.append((i, " ".join(parts)))
    docs.append((200, docs[50][1]))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((*r[:4], tuple(r[4]), r[5]) for r in got.collect()) == brute_force(docs, items, 10)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 3), (None, "a b c", 4)], "doc_id long, text string, hash long")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r)[:3] for r in contamination(docs, none).collect()} == {(1, 3, 0), (None, 3, 0)}
    items = docs.select("doc_id", "text").toDF("item_id", "text")
    assert {tuple(r)[:4] for r in contamination(docs, items).collect()} == {(1, 3, 3, 1), (None, 3, 3, 1)}
    assert contamination(docs.limit(0), items).collect() == []
    alone = spark.createDataFrame([(None, "x a b c"), (None, "y a b c z"), (7, "x y")], "doc_id long, text string")
    assert {tuple(r)[:4] for r in contamination(alone, items).collect()} == {(None, 4, 3, 1), (None, 5, 3, 1), (7, 2, 0, 0)}

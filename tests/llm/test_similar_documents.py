import random

import pytest

from cohortlens.llm.similar_documents import Threshold, link_documents


def brute_force(rows, words, threshold):
    """Components by comparing every pair of documents."""
    sets = {}
    for doc_id, text in rows:
        tokens = (text or "").lower().split()
        runs = {tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
        sets[doc_id] = runs
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and threshold.denominator * both >= threshold.numerator * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(d, len(sets[d]), find(d)) for d in ids}


def near_copies(rng, groups, copies, length, edits):
    """Made-up texts: per group a base text and copies with a few words replaced."""
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(*length))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(*edits)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(
    ("words", "threshold", "region_rows"),
    [(3, Threshold(90, 100), 2000), (5, Threshold(80, 100), 2000), (3, Threshold(90, 100), 12), (5, Threshold(80, 100), 12)],
)
def test_components_equal_brute_force(spark, words, threshold, region_rows):
    rng = random.Random(words)
    texts = near_copies(rng, 6, 25, (30, 260), (0, 6)) + near_copies(rng, 40, 2, (4, 90), (0, 2)) + near_copies(rng, 1, 60, (70, 70), (1, 3))
    texts += ["", None, " \t\n", "one", "One", "one two", "x " * 5000, "x " * 5001, texts[0], texts[0]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = link_documents(docs, words, threshold, region_rows=region_rows)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, words, threshold)


def test_odd_rows_and_columns(spark):
    text = "a b c d e f g h i j k l"
    rows = [(1, text, 7, 1), (1, text, 7, 1), (None, text, 8, 2), (5, text.upper(), 9, 3), (6, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, region long, set_id long")
    got = sorted((tuple(r) for r in link_documents(docs, 3).collect()), key=str)
    assert got == [(1, 10, 1), (1, 10, 1), (5, 10, 1), (6, 0, 6), (None, 10, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_documents(docs).collect() == []

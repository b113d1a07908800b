import random

import pyarrow as pa

from cohortlens.llm.quality_classifier import metadata_features, score_quality, train_on

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, n, seed):
    """Made-up pages: good prose mostly from one source, shouted adverts mostly from another."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        good = rng.random() < 0.6
        words = [rng.choice(["river", "stone", "green", "walk", "under"]) + str(rng.randrange(9)) for _ in range(rng.randint(5, 60))]
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((i, text, "en", f"s{rng.choice([1, 1, 1, 2]) if good else rng.choice([2, 2, 2, 1])}", len(text)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(spark, 900, 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    good = {r[0]: int(not r[1].isupper()) for r in rows}
    labels = spark.createDataFrame([(i, good[i], None) for i in range(0, 900, 3)], "doc_id long, quality int, text string")
    got = score_quality(docs, train_on(docs, labels, 250, 300)).collect()
    assert len(got) == 900
    right = [r.kept == bool(good[r.doc_id]) for r in got if r.doc_id % 3]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_metadata_tells_values_of_equal_length_apart():
    same = lambda value: pa.array([value] * 10)
    numbered = pa.array([f"src{i}" for i in range(10)])
    languages = pa.array(["en", "de", "fr", "es", "it", "pt", "nl", "sv", "pl", "cs"])
    for columns in ((same("en"), numbered, same(50)), (languages, same("web"), same(50)), (same("en"), same("web"), pa.array([4**i for i in range(10)]))):
        assert len({row.tobytes() for row in metadata_features(*columns)}) == 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "s", -5), (3, "x" * 3_000_000, "en", "s", 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert train_on(docs, none, 10, 10) is None
    assert [tuple(r)[1:] for r in score_quality(docs, None).collect()] == [(None, None, None, True)] * 3
    rows = corpus(spark, 100, 2)
    labels = spark.createDataFrame([(r[0], int(not r[1].isupper())) for r in rows], "doc_id long, quality int")
    model = train_on(spark.createDataFrame(rows, SCHEMA), labels, 100, 10)
    assert len(score_quality(docs, model).collect()) == 3
    assert score_quality(docs.limit(0), model).collect() == []

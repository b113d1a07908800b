import math

import numpy as np
import pytest

from cohortlens.llm.queries import vector_codes
from cohortlens.llm.vector_codes import Slices, compress_vectors


def brute_force(rows, parts, entries, rounds, scale):
    """(id, code, error) of each vector by comparing it with every codebook entry, and the codebooks."""
    whole = [(i, [math.floor(x * scale) for x in v]) for i, v in sorted(rows)]
    width = len(whole[0][1]) // parts
    books = [[v[p * width : (p + 1) * width] for _, v in whole[:entries]] for p in range(parts)]

    def nearest(p, part):
        away = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in books[p]]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        for p in range(parts):
            own = [v[p * width : (p + 1) * width] for _, v in whole]
            code = [nearest(p, part)[0] for part in own]
            members = [[part for part, c in zip(own, code) if c == k] for k in range(len(books[p]))]
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else books[p][k] for k, m in enumerate(members)]
    found = [(i, [nearest(p, v[p * width : (p + 1) * width]) for p in range(parts)]) for i, v in whole]
    return [(i, bytes(c for c, _ in f), sum(d for _, d in f)) for i, f in found], books


@pytest.mark.parametrize(("parts", "entries", "dimensions"), [(8, 16, 64), (2, 5, 6), (3, 70, 3)])
def test_codes_equal_brute_force(spark, parts, entries, dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(20, dimensions))
    points = centres[rng.integers(20, size=300)] + rng.normal(size=(300, dimensions)) * 0.2
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(300), points)]
    rows += [(300 + i, v) for i, (_, v) in enumerate(rows[:20])]
    coded, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), parts, entries, 4, 100)
    want, want_books = brute_force(rows, parts, entries, 4, 100)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == want
    assert [book.tolist() for book in books] == want_books


def test_slices_hold_every_entry_within_the_radius():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-9, 9, size=(130, 3)), rng.integers(-12, 12, size=(400, 3))
    radius = rng.integers(0, 8, size=400)
    masks = Slices(entries).within(points, radius)
    inside = np.abs(points[:, None] - entries[None]).max(axis=2) <= radius[:, None]
    found = (masks[:, np.arange(130) // 64] >> (np.arange(130) % 64).astype(np.uint64)) & np.uint64(1)
    assert (found.astype(bool) == inside).all()


def test_unusable_vectors_and_other_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], 7), (1, [0.5, 1.0], 7), (None, [0.5, 1.0], 8), (2, None, 1), (3, [nan, 1.0], 1), (4, [inf, 1.0], 1)]
    rows += [(5, [None, 1.0], 1), (6, [1e30, 1.0], 1), (7, [1.0], 1), (8, [], 1), (9, [-0.25, 3.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int")
    coded, books = compress_vectors(vectors, parts=2, entries=4)
    assert sorted(((r.vec_id, r.error) for r in coded.collect()), key=str) == [(1, 0), (1, 0), (9, 0), (None, 0)]
    assert len(books) == 2


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books == []


def test_query_sums_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64).tolist(), [None, 1, 2][i % 3]) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in vector_codes(spark, str(tmp_path)).collect()}
    for label in range(3):
        group = [r for i, r in got.items() if i % 3 == label]
        assert {r.label_error for r in group} == {sum(r.error for r in group)}
    assert len(got) == 90 and len({r.codebooks_sha256 for r in got.values()}) == 1 and len(got[0].code) == 16

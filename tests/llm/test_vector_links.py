import numpy as np
import pytest

from cohortlens.llm.vector_links import Rounded, link_vectors


def brute_force(rows, cosine):
    """(id, n_links, component, kept) by comparing every pair of rows."""
    usable = [(i, label, np.array(v, float)) for i, v, label in rows if v and label is not None and None not in v]
    usable = [(i, label, v / np.linalg.norm(v)) for i, label, v in usable if np.isfinite(v).all() and v.any()]
    links = {i: [] for i, _, _ in rows}
    for k, (i, label, v) in enumerate(usable):
        for j, other, w in usable[k + 1 :]:
            if label == other and len(v) == len(w) and v @ w >= cosine:
                links[i].append(j)
                links[j].append(i)
    found = set()
    for i in links:
        seen, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in seen and not seen.add(k)]
        found.add((i, len(links[i]), min(seen), min(seen) == i))
    return found


def near_groups(rng, dimensions, groups, size, noise):
    """Made-up vectors: groups around random centres, some of them links of a chain."""
    points = []
    for _ in range(groups):
        centre, step = rng.normal(size=(2, dimensions))
        for k in range(size):
            points.append(centre + rng.normal(size=dimensions) * noise + step * 0.05 * k)
    return points


@pytest.mark.parametrize(("dimensions", "cosine", "tile_rows"), [(64, 0.98, 16384), (64, 0.98, 37), (5, 0.98, 50), (3, 0.9, 20)])
def test_links_equal_brute_force(spark, dimensions, cosine, tile_rows):
    rng = np.random.default_rng(dimensions + tile_rows)
    points = near_groups(rng, dimensions, 12, 25, 0.1) + near_groups(rng, dimensions, 100, 1, 0)
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(3)) or None) for i, v in enumerate(points)]
    rows += [(1000 + i, rows[i % 40][1], rows[i % 40][2]) for i in range(90)]
    rows += [(2000, [0.0] * dimensions, 1), (2001, None, 1), (2002, [], 1), (2003, [None] * dimensions, 1), (2004, [float("nan")] * dimensions, 1)]
    rows += [(2005, [float("inf")] * dimensions, 1), (2006, [1.0, 2.0], 1), (2007, [2.0, 4.0], 1), (2008, [1e-30, 2e-30], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = link_vectors(vectors, cosine, tile_rows=tile_rows)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, cosine)


def test_no_pair_above_the_threshold_is_left_out_by_rounding():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(300, 16)) * rng.choice([0.01, 1, 30], size=(300, 16))
    b = a + rng.normal(size=a.shape) * np.abs(a) * rng.uniform(0, 0.5, size=(300, 1))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    for cosine in (0.8, 0.98, 0.999):
        possible = set(zip(*Rounded(a).possible(slice(0, 300), Rounded(b), cosine)))
        assert set(zip(*np.nonzero(a @ b.T >= cosine))) <= possible
        assert len(possible) < 90000


def test_odd_rows_and_columns(spark):
    rows = [(1, [1.0, 0.0], 0, 5), (1, [1.0, 0.0], 0, 5), (None, [1.0, 0.0], 0, 5), (3, [1.0, 0.01], 0, 6), (4, [1.0, 0.0], None, 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, key int")
    got = sorted((tuple(r) for r in link_vectors(vectors).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (3, 2, 1, False), (4, 0, 4, True), (None, 0, None, True)]


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []

"""Kernel densities and box statistics against NumPy, and the exam correlation test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import stats as T
from cohortlens.operators.scores import SCORE_METRICS

from test_stats import long_rows

GROUPS = {
    "A": (1, [1, 2, 2, 4, 7.5, 3]),
    "B": (2, [2, 3, 5, 5, 5, 5]),
    "C": (3, [5, 6, 7, 9, 12, 6.5, 8]),
    "D": (4, [4]),
}


def quantile(v, p):
    s = sorted(v)
    pos = (len(s) - 1) * p
    lo = math.floor(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


def bandwidth(v):
    x = np.array(v, dtype=float)
    sd = x.std(ddof=1)
    iqr = quantile(v, 0.75) - quantile(v, 0.25)
    lo = min(sd, iqr / 1.34)
    if not lo > 0:
        lo = sd if sd > 0 else (abs(x[0]) if x[0] != 0 else 1.0)
    return 0.9 * lo * len(x) ** -0.2


def test_violin_density_matches_direct_sum(spark):
    got = {}
    for r in T.violin_density(long_rows(spark, groups=GROUPS)).collect():
        got.setdefault(r.assignment_name, []).append((r.point, r.x, r.density))
    assert set(got) == {"A", "B", "C"}
    for name, pts in got.items():
        v = np.array(GROUPS[name][1], dtype=float)
        bw = bandwidth(GROUPS[name][1])
        grid = np.linspace(v.min() - 3 * bw, v.max() + 3 * bw, 512)
        want = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / bw) ** 2).sum(axis=1) / (len(v) * bw * math.sqrt(2 * math.pi))
        pts.sort()
        assert [p for p, _, _ in pts] == list(range(512))
        assert np.allclose([x for _, x, _ in pts], grid, rtol=0, atol=1e-9)
        err = np.abs(np.array([d for _, _, d in pts]) - want).max()
        assert err <= 1e-3 * want.max()


def test_box_stats(spark):
    got = {r.assignment_name: r for r in T.box_stats(long_rows(spark, groups=GROUPS)).collect()}
    assert set(got) == {"A", "B", "C"}
    for name, r in got.items():
        v = GROUPS[name][1]
        q1, q3 = quantile(v, 0.25), quantile(v, 0.75)
        lower = min(x for x in v if x >= q1 - 1.5 * (q3 - q1))
        upper = max(x for x in v if x <= q3 + 1.5 * (q3 - q1))
        assert (r.q1, r.median, r.q3) == (pytest.approx(q1), pytest.approx(quantile(v, 0.5)), pytest.approx(q3))
        assert (r.lower, r.upper) == (lower, upper)
        assert r.n_outliers == sum(1 for x in v if x < lower or x > upper)


def exam_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "course_code string, term string, question string, anon_student_id string, thinking double, "
        "social_leadership double, work_lifestyle double, experiential double, n_sources bigint, midterm_score double",
    )


def t_two_sided_even_df(t, df):
    """P(|T| > t) for Student's t with an even df, by the closed-form finite series."""
    theta = math.atan(abs(t) / math.sqrt(df))
    c2 = math.cos(theta) ** 2
    term, total = 1.0, 1.0
    for k in range(1, df // 2):
        term *= c2 * (2 * k - 1) / (2 * k)
        total += term
    return 1.0 - math.sin(theta) * total


def test_trend_p_value_closed_form(spark):
    r = T.linear_trend(long_rows(spark)).first()
    assert r.p_value == pytest.approx(t_two_sided_even_df(r.statistic, 10), rel=1e-9)


@pytest.mark.parametrize("chart", ["box_stats", "violin_density"])
def test_chart_by_cohort_equals_each_cohort_alone(spark, chart):
    from pyspark.sql import functions as F

    one = long_rows(spark, groups=GROUPS).withColumn("course_code", F.lit("c1"))
    other = {"A": (1, [3, 1, 4, 1, 5]), "B": (2, [9, 2, 6, 5, 3]), "E": (5, [5, 8, 9, 7])}
    two = long_rows(spark, groups=other).withColumn("course_code", F.lit("c2"))
    fn = getattr(T, chart)
    by = fn(one.unionByName(two), by=["course_code"]).collect()
    for code, part in (("c1", one), ("c2", two)):
        alone = sorted(tuple(r) for r in fn(part).collect())
        mine = sorted(tuple(r)[1:] for r in by if r.course_code == code)
        assert len(mine) == len(alone)
        for a, b in zip(mine, alone):
            assert a[:2] == b[:2]
            assert all(x == pytest.approx(y) for x, y in zip(a[2:], b[2:]))

"""Golden numbers for the group statistics and exactness laws of the ranking plan.

The fixture is three assignments with values {1, 2, 2, 4}, {2, 3, 5, 5} and
{5, 6, 7, 9} at orders 1, 2 and 3; the expected figures follow from the
textbook formulas.
"""

import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import ranking as R
from cohortlens.operators import scores as S
from cohortlens.operators import stats as T
from cohortlens.plans import analysis

GROUPS = {"A": (1, [1, 2, 2, 4]), "B": (2, [2, 3, 5, 5]), "C": (3, [5, 6, 7, 9])}


def long_rows(spark, metric="analytic", groups=GROUPS):
    rows = []
    k = 0
    for name, (order, values) in groups.items():
        for v in values:
            k += 1
            rows.append((order, name, name.lower(), "Sep 1", f"Student {k}", metric, float(v)))
    return spark.createDataFrame(
        rows,
        "assignment_order int, assignment_name string, short_name string, due_date string, "
        "anon_student_id string, metric string, value double",
    )


def test_describe_metrics(spark):
    got = {r.assignment_name: r for r in T.describe_metrics(long_rows(spark)).collect()}
    a = got["A"]
    assert (a.n_texts, a.n_students) == (4, 4)
    assert a.mean == pytest.approx(2.25)
    assert a.median == pytest.approx(2.0)
    assert a.sd == pytest.approx(1.258306, abs=1e-6)
    assert a.iqr == pytest.approx(0.75)
    assert (a.min, a.max) == (1.0, 4.0)
    assert a.metric_label == "Analytic"


def test_zscore_profile(spark):
    z = T.zscore_profile(T.describe_metrics(long_rows(spark)))
    got = {r.assignment_name: r.z_mean for r in z.collect()}
    assert got["A"] == pytest.approx(-0.872872, abs=1e-6)
    assert got["B"] == pytest.approx(-0.218218, abs=1e-6)
    assert got["C"] == pytest.approx(1.091089, abs=1e-6)
    assert sum(got.values()) == pytest.approx(0.0, abs=1e-12)


def test_zscore_null_when_constant(spark):
    groups = {"A": (1, [1, 3]), "B": (2, [2, 2])}
    z = T.zscore_profile(T.describe_metrics(long_rows(spark, groups=groups)))
    assert all(r.z_mean is None for r in z.collect())


def test_kruskal_wallis(spark):
    r = T.kruskal_wallis(long_rows(spark)).first()
    assert r.kw_statistic == pytest.approx(7.874101, abs=1e-6)
    assert r.kw_p == pytest.approx(0.019506, abs=1e-6)
    assert r.kw_p_fdr == pytest.approx(r.kw_p)


def test_kruskal_wallis_monotone_transform(spark):
    base = T.kruskal_wallis(long_rows(spark)).first().kw_statistic
    moved = long_rows(spark).withColumn("value", F.exp(F.col("value")) * 3 + 7)
    assert T.kruskal_wallis(moved).first().kw_statistic == pytest.approx(base, rel=1e-12)


def test_kruskal_wallis_guards(spark):
    few = {"A": (1, [1, 2]), "B": (2, [3, 4])}
    constant = {"A": (1, [5, 5, 5]), "B": (2, [5, 5, 5])}
    one_group = {"A": (1, [1, 2, 3, 4, 5, 6])}
    for groups in (few, constant, one_group):
        r = T.kruskal_wallis(long_rows(spark, groups=groups)).first()
        assert r.kw_statistic is None and r.kw_p is None and r.kw_p_fdr is None


def test_linear_trend(spark):
    r = T.linear_trend(long_rows(spark)).first()
    assert r.term == "assignment_order"
    assert r.estimate == pytest.approx(2.25)
    assert r.std_error == pytest.approx(0.521416, abs=1e-6)
    assert r.statistic == pytest.approx(4.315170, abs=1e-6)
    assert r.p_value == pytest.approx(0.001525, abs=1e-6)


def test_linear_trend_perfect_fit(spark):
    groups = {"A": (1, [1, 1]), "B": (2, [3, 3]), "C": (3, [5, 5])}
    r = T.linear_trend(long_rows(spark, groups=groups)).first()
    assert r.estimate == pytest.approx(2.0)
    assert r.std_error == 0.0
    assert r.statistic is None
    assert r.p_value == 0.0


def test_pairwise_wilcoxon(spark):
    got = {(r.group1, r.group2): r.p_fdr for r in T.pairwise_wilcoxon(long_rows(spark)).collect()}
    assert set(got) == {("B", "A"), ("C", "A"), ("C", "B")}
    assert got[("B", "A")] == pytest.approx(0.180403, abs=1e-6)
    assert got[("C", "A")] == pytest.approx(0.081772, abs=1e-6)
    assert got[("C", "B")] == pytest.approx(0.081772, abs=1e-6)


def test_pairwise_wilcoxon_guard_row(spark):
    groups = {"A": (1, [1, 2]), "B": (2, [3])}
    rows = T.pairwise_wilcoxon(long_rows(spark, groups=groups)).collect()
    assert len(rows) == 1
    assert rows[0].metric == "analytic" and rows[0].group1 is None and rows[0].p_fdr is None


def test_adjust_bh(spark):
    ps = [0.01, 0.04, 0.03, None, 0.04, 0.5]
    df = spark.createDataFrame([(f"m{i}", p) for i, p in enumerate(ps)], "metric string, p double")
    got = {r.metric: r.q for r in T.adjust_bh(df, [], "p", "q").collect()}
    m = 5
    live = sorted(p for p in ps if p is not None)
    want = {}
    for i, p in enumerate(ps):
        if p is None:
            want[f"m{i}"] = None
            continue
        ranks = [j + 1 for j, x in enumerate(live) if x >= p]
        want[f"m{i}"] = min(1.0, min(m * live[j - 1] / j for j in ranks))
    for k, v in want.items():
        assert got[k] == (None if v is None else pytest.approx(v))
    assert got["m1"] == got["m4"]


def test_correlation_example(spark):
    rows = [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (9.0, None), (None, 7.0)]
    df = spark.createDataFrame(rows, "analytic double, tone double")
    got = {(r.metric_x, r.metric_y): r.r for r in T.correlation_long(df, ["analytic", "tone"]).collect()}
    assert got[("analytic", "tone")] == pytest.approx(0.5)
    assert got[("tone", "analytic")] == pytest.approx(0.5)
    assert got[("analytic", "analytic")] == 1.0
    assert len(got) == 4


def test_correlation_matrix_square(spark):
    rows = [(float(i), float(i * i % 7), 3.0) for i in range(10)]
    df = spark.createDataFrame(rows, "analytic double, tone double, perception double")
    m = T.correlation_matrix(df, ["analytic", "tone", "perception"]).collect()
    assert [r.metric for r in m] == ["analytic", "tone", "perception"]
    assert m[0].tone == pytest.approx(m[1].analytic)
    assert m[2].perception is None and m[0].perception is None


def test_accumulate_weighted_mean(spark):
    rows = [
        ("c", "t", 1, "A", "a", "Sep 1", None, "s10_a.txt", 1, 100, 10.0),
        ("c", "t", 1, "A", "a", "Sep 1", None, "s10_a.txt", 2, 300, 30.0),
        ("c", "t", 1, "A", "a", "Sep 1", None, "s10_a.txt", 3, 0, 99.0),
        ("c", "t", 1, "A", "a", "Sep 1", None, "s10_a.txt", 4, None, 50.0),
        ("c", "t", 1, "A", "a", "Sep 1", None, "_x.txt", 1, 20, float("nan")),
    ]
    df = spark.createDataFrame(
        rows,
        "course_code string, term string, assignment_order int, assignment_name string, short_name string, "
        "due_date string, exam_mapping_note string, filename string, segment int, wc bigint, analytic double",
    )
    got = {r.filename: r for r in S.accumulate_segments(df, ["analytic"]).collect()}
    assert got["s10_a.txt"].analytic == pytest.approx(25.0)
    assert got["s10_a.txt"].segment_count == 4 and got["s10_a.txt"].wc == 400
    assert got["s10_a.txt"].original_student_id == "s10"
    assert got["_x.txt"].analytic is None
    assert got["_x.txt"].original_student_id == "_x.txt"


def test_composites_skip_nulls(spark):
    df = spark.createDataFrame(
        [(10.0, None, None, None, 1.0, 2.0, None, None, 4.0)],
        "analytic double, cognition double, clout double, social double, lifestyle double, work double, "
        "perception double, space double, tone double",
    )
    r = S.add_composites(df).first()
    assert r.thinking == 10.0
    assert r.social_leadership is None
    assert r.work_lifestyle == 1.5
    assert r.experiential == 4.0


def _brute_running(rows):
    out = {}
    for key in {k for k, _, _ in rows}:
        acc = 0
        for _, v, c in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            acc += c
            out[(key, v)] = acc
    return out


@pytest.mark.parametrize("ranges", [1, 5, 40])
def test_running_counts_over_ranges_are_exact(spark, ranges):
    rnd = random.Random(7)
    rows = []
    for key in ("hot", "cold", None):
        n = 300 if key == "hot" else 12
        for v in rnd.sample(range(10_000), n):
            rows.append((key, float(v), rnd.randint(1, 4)))
    df = spark.createDataFrame(rows, "k string, v double, c long")
    got = R.running_counts(df, ["k"], ["v"], ["c"], ranges=ranges).collect()
    assert {(r.k, r.v): r.c_cum for r in got} == _brute_running(rows)


def test_exact_quantiles_match_interpolation(spark):
    rnd = random.Random(3)
    values = [float(rnd.randint(0, 40)) for _ in range(101)] + [1.5, 2.5]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = R.exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    s = sorted(values)

    def q(p):
        pos = (len(s) - 1) * p
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert (got.q1, got.med, got.q3) == (pytest.approx(q(0.25)), pytest.approx(q(0.5)), pytest.approx(q(0.75)))


def test_dense_rank_binary_order(spark):
    ids = ["b", "B", "a", "a", "é", " a", "Z"]
    df = spark.createDataFrame([("c", "t", i) for i in ids], "course_code string, term string, original_student_id string")
    got = {r.original_student_id: r.anon_student_id for r in S.pseudonym_map(df).collect()}
    order = sorted(set(ids), key=lambda s: s.encode("utf-8"))
    assert got == {s: f"Student {i + 1}" for i, s in enumerate(order)}


def test_pairwise_by_cohort_equals_each_cohort_alone(spark):
    one = long_rows(spark).withColumn("course_code", F.lit("c1"))
    other = {"A": (1, [3, 1, 4, 1, 5]), "B": (2, [9, 2, 6, 5, 3]), "D": (4, [5, 8, 9, 7])}
    two = long_rows(spark, groups=other).withColumn("course_code", F.lit("c2"))
    both = one.unionByName(two)
    by = {(r.course_code, r.group1, r.group2): r.p_fdr for r in T.pairwise_wilcoxon(both, by=["course_code"]).collect()}
    for code, part in (("c1", one), ("c2", two)):
        alone = {(r.group1, r.group2): r.p_fdr for r in T.pairwise_wilcoxon(part).collect()}
        mine = {(g1, g2): p for (c, g1, g2), p in by.items() if c == code}
        assert mine.keys() == alone.keys()
        for k, p in alone.items():
            assert mine[k] == pytest.approx(p)


@pytest.mark.parametrize("ranges", [1, 20])
def test_running_counts_without_keys(spark, ranges):
    rnd = random.Random(11)
    values = rnd.sample(range(100_000), 200)
    rows = [(float(v), rnd.randint(1, 3)) for v in values]
    df = spark.createDataFrame(rows, "v double, c long")
    got = {r.v: r.c_cum for r in R.running_counts(df, [], ["v"], ["c"], ranges=ranges).collect()}
    acc, want = 0, {}
    for v, c in sorted(rows):
        acc += c
        want[v] = acc
    assert got == want


def test_rank_tests_bear_millions_of_equal_values(spark):
    n = 3_000_000
    rows = spark.range(2 * n + 2).select(
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("assignment_name"),
        F.lit("tone").alias("metric"),
        F.when(F.col("id") >= 2 * n, F.col("id").cast("double")).otherwise(0.0).alias("value"),
    )
    assert T.kruskal_wallis(rows).first().kw_p == pytest.approx(1, abs=0.4)
    assert T.pairwise_wilcoxon(rows).first().p_fdr == pytest.approx(1, abs=0.4)


def test_student_progress_against_plain_python(spark):
    random.seed(3)
    rows = [
        ("C1", f"Student {s}", order, f"A{order}{'b' * (order == 3 and s % 2)}", metric, random.uniform(0, 9))
        for s in range(6) for order in range(1, 5) for metric in ("tone", "cause") for _ in range(s % 3) if (s + order) % 4
    ]
    rows.append(("C2", "Student 1", 1, "A1", "tone", 4.0))
    long = spark.createDataFrame(rows, "course string, anon_student_id string, assignment_order int, assignment_name string, metric string, value double")
    own, classes, relative = {}, {}, {}
    for course, student, order, name, metric, value in rows:
        own.setdefault((course, order, name, metric, student), []).append(value)
    for key, values in own.items():
        classes.setdefault(key[:4], []).append(sum(values) / len(values))
    for (course, order, name, metric, student), values in own.items():
        mean = classes[course, order, name, metric]
        relative.setdefault((course, student, metric), []).append((order, sum(values) / len(values) - sum(mean) / len(mean)))
    got = {(r.course, r.anon_student_id, r.metric): r for r in T.student_progress(long, ["course"]).collect()}
    assert set(got) == set(relative)
    for key, points in relative.items():
        x, y = zip(*points)
        mx, my = sum(x) / len(x), sum(y) / len(y)
        sxx = sum((a - mx) ** 2 for a in x)
        assert got[key].n_assignments == len(points) and got[key].mean_relative == pytest.approx(my, abs=1e-9)
        assert got[key].slope == (pytest.approx(sum((a - mx) * (b - my) for a, b in points) / sxx, abs=1e-9) if sxx else None)
    assert got["C2", "Student 1", "tone"].mean_relative == 0


def test_profiles_of_means_need_no_ranks(spark, sf001):
    """Ranks and quantiles store an intermediate table, so plans without them read the submissions only."""
    for profile in (analysis.zscore_profile, analysis.zscore_profile_by_cohort, analysis.mean_profile):
        plan = profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "_range" not in plan and "cnt" not in plan


def test_pairwise_tests_do_not_depend_on_blocks(spark):
    random.seed(5)
    rows = [
        (course, f"Student {i}", f"A{random.randrange(7 if course == 'C1' else 3)}", metric, float(random.randrange(12)))
        for course in ("C1", "C2") for metric in ("tone", "cause") for i in range(90)
    ]
    long = spark.createDataFrame(rows, "course string, anon_student_id string, assignment_name string, metric string, value double")
    tests = lambda block: {tuple(r)[:2] + tuple(r)[3:5]: r.p_fdr for r in T.pairwise_wilcoxon(long, by=["course"], block=block).collect()}
    whole = tests(16)
    assert len(whole) == 2 * (7 * 6 // 2 + 3)
    for block in (1, 2, 3):
        assert tests(block) == pytest.approx(whole)


@pytest.mark.parametrize("far", [0.0, 1e9, float("inf")])
def test_quantiles_rank_few_values_and_bear_outliers(spark, monkeypatch, far):
    rnd = random.Random(5)
    values = [rnd.random() for _ in range(4000)] + [far]
    ranked = []
    whole = R.running_counts
    monkeypatch.setattr(R, "running_counts", lambda hist, *a, **b: ranked.append(hist.count()) or whole(hist, *a, **b))
    got = R.exact_quantiles(spark.createDataFrame([(None, v) for v in values], "g string, v double"), ["g"], "v", {"med": 0.5}).first()
    assert got.med == sorted(values)[2000]
    assert far or ranked[0] < len(values) / 10


@pytest.mark.parametrize("ranges", [1, 7])
def test_rank_sums_over_ranges(spark, ranges):
    rnd = random.Random(11)
    rows = [(k, float(rnd.randint(0, 60)), rnd.choice("abc")) for k in ["hot"] * 500 + [None] * 20]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sums = R.rank_sums(spark.createDataFrame(rows, "k string, v double, g string"), ["k"], "v", "g")
        got = {(r.k, r.g): (r.n_i, r.r_i, r.ties) for r in sums.collect()}
        plan = sums._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for k, v, g in rows:
        same, less = (sum(1 for x in rows if x[0] == k and test(x[1])) for test in (lambda x: x == v, lambda x: x < v))
        n, r, t = want.get((k, g), (0, 0.0, 0))
        want[k, g] = (n + 1, r + less + (same + 1) / 2, t + same * same - 1)
    assert got == want
    moves = re.findall(r"partitioning\([^)]*\bv#", plan.partition("== Initial Plan ==")[0])
    assert len(moves) <= 2  # into ranges, and equal values together


def test_students_are_told_apart_once_for_all_metrics(spark):
    rows = long_rows(spark)
    rows = rows.union(rows.withColumn("metric", F.lit("tone")).where("value > 2"))
    rows = rows.union(rows.where("value = 9")).union(rows.where("value = 4").withColumn("anon_student_id", F.lit(None).cast("string")))
    want = {(r.assignment_name, r.metric): r.n for r in rows.groupBy("assignment_name", "metric").agg(F.count_distinct("anon_student_id").alias("n")).collect()}
    for describe in (T.describe_metrics, T.approx_describe_metrics):
        table = describe(rows)
        assert {(r.assignment_name, r.metric): r.n_students for r in table.collect()} == want
        assert not re.search(r"hashpartitioning\([^)]*metric#[^)]*anon_student_id#", table._jdf.queryExecution().executedPlan().toString())


def _joins_by_sorting(spark, statistic):
    """Whether a statistic per cohort deals out whole groups for a join, where Spark itself broadcasts nothing."""
    rows = long_rows(spark).withColumns({"course_code": F.lit("A"), "term": F.lit("1")})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return "SortMergeJoin" in statistic(rows, by=S.COHORT)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_classes_do_not_meet_their_mean_in_one_task(spark):
    assert not _joins_by_sorting(spark, T.student_progress)


def test_large_groups_do_not_meet_their_fences_in_one_task(spark):
    assert not _joins_by_sorting(spark, T.box_stats)


def test_pair_rank_sums_over_ranges_and_blocks(spark):
    rng = random.Random(3)
    rows = [(k, g, rng.choice([None, float("nan"), *map(float, range(9))])) for k in (1, 2) for g in range(5) for _ in range(7 * g + 3)]
    df = spark.createDataFrame(rows, "k int, g int, v double").repartition(5)
    size = lambda v: -1 if v is None else 99 if v != v else v
    for block in (2, 16):
        got = {(r.k, r.a, r.b): (r.above, r.ties) for r in R.pair_rank_sums(df, "k", "v", "g", block).collect() if r.a < r.b}
        assert len(got) == 20
        for (k, a, b), found in got.items():
            x, y = ([size(v) for kk, g, v in rows if (kk, g) == (k, end)] for end in (a, b))
            above = sum((p > q) + (p == q) / 2 for p in x for q in y)
            ties = sum(3 * x.count(v) * y.count(v) * (x.count(v) + y.count(v)) for v in set(x))
            assert found == (above, ties)


def test_correlations_of_many_partitions(spark):
    rng = random.Random(4)
    rows = [(c, 1e6 + i + rng.random(), None if i % 3 else 1e6 - i * rng.random(), 0.1) for c in ("x", None) for i in range(60)]
    df = spark.createDataFrame(rows, "c string, analytic double, tone double, insight double").repartition(7)
    got = {(r.c, r.metric_x, r.metric_y): r.r for r in T.correlation_long(df, by=["c"]).where("c is not null or metric_x = 'insight'").collect()}
    both = [(a, b) for c, a, b, _ in rows if c == "x" and b is not None]
    assert got["x", "analytic", "tone"] == pytest.approx(statistics.correlation(*zip(*both)), rel=1e-9)
    assert got["x", "analytic", "analytic"] == 1
    assert got["x", "insight", "tone"] is None and got["x", "insight", "insight"] is None

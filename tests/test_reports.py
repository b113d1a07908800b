"""Reports without reference SQL: checked against brute force, exact values or error bounds."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.naming import clean_names
from cohortlens.operators import stats as T
from cohortlens.plans import analysis, splitting

from test_stats import long_rows


def test_clean_names():
    names = ["Filename", "Segment", "WC", "BigWords", "Analytic", "3rd Person", "big_words", "Tone (%)", "WC", "x"]
    got = clean_names(names)
    assert got == ["filename", "segment", "wc", "big_words", "analytic", "x3rd_person", "big_words_2",
                   "tone", "wc_2", "x"]
    assert clean_names(got) == got


def test_answer_lengths_brute_force(spark, sf001):
    got = {(r.folder, r.question_no): r for r in splitting.answer_lengths(spark, sf001).collect()}
    groups = {}
    for r in splitting.answers(spark, sf001).collect():
        groups.setdefault((r.path.split("/")[1], r.question_no), []).append(r.answer)
    assert set(got) == set(groups)
    for key, answers in groups.items():
        words = [len(a.split()) for a in answers]
        g = got[key]
        assert g.n_answers == len(answers)
        assert g.n_empty == sum(1 for a in answers if a == "")
        assert g.mean_words == pytest.approx(statistics.fmean(words))
        assert g.median_words == pytest.approx(statistics.median(words))
        assert g.max_words == max(words)


def test_approx_describe_within_rank_error(spark, sf001):
    def key(r):
        return (r.assignment_order, r.assignment_name, r.short_name, r.due_date, r.metric)

    approx = {key(r): r for r in analysis.approx_describe_metrics(spark, sf001).collect()}
    exact = {key(r): r for r in analysis.describe_metrics(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    for r in analysis.melt_metrics(spark, sf001).collect():
        values.setdefault(key(r), []).append(r.value)
    for k, e in exact.items():
        a = approx[k]
        assert (a.n_texts, a.n_students) == (e.n_texts, e.n_students)
        assert a.mean == pytest.approx(e.mean) and (a.min, a.max) == (e.min, e.max)
        s = sorted(values[k])
        n = len(s)
        ranks = [i for i, v in enumerate(s) if v == a.median]
        assert ranks and min(abs(i - 0.5 * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_approx_cohort_students_within_five_percent(spark, sf001):
    acc = analysis.accumulate_segments(spark, sf001)
    exact = {(r.course_code, r.term): (r.n, r.s) for r in acc.groupBy("course_code", "term").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("original_student_id").alias("s")).collect()}
    got = {(r.course_code, r.term): r for r in analysis.approx_cohort_students(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, s) in exact.items():
        assert got[k].n_submissions == n
        assert abs(got[k].approx_students - s) <= 0.05 * s


def test_result_tables_row_counts(spark, sf001):
    written = {r.table_no: r.rows for r in analysis.write_result_tables(spark, sf001).collect()}
    assert written["00"] == analysis.match_files(spark, sf001).count()
    assert written["01"] == analysis.accumulated_submissions(spark, sf001).count()
    assert written["02"] == analysis.describe_metrics(spark, sf001).count()
    assert written["03"] == analysis.kruskal_wallis(spark, sf001).count()
    assert written["05"] == analysis.pairwise_wilcoxon(spark, sf001).count()
    assert written["07"] == 12


def test_result_tables_hold_no_original_ids(spark, sf001, scratch):
    out = os.path.join(scratch, "results")
    analysis.run_analysis(spark, sf001, out)
    assert sorted(os.listdir(out)) == [
        "00_file_lookup", "01_accumulated", "02_descriptives", "03_kruskal_wallis", "04_trends",
        "05_pairwise_tests", "06_zscores", "07_correlations", "missing_assignments",
    ]
    assert os.listdir(scratch) == ["results"]
    ids = {r.original_student_id for r in analysis.accumulate_segments(spark, sf001).collect()}
    paths = {r.path for r in spark.read.parquet(os.path.join(sf001, "score_files.parquet")).collect()}
    for name in os.listdir(out):
        df = spark.read.parquet(f"{out}/{name}")
        for c, t in df.dtypes:
            if t == "string":
                vals = {r[0] for r in df.select(c).distinct().collect()}
                assert not (vals & ids), (name, c)
                assert not (vals & paths), (name, c)


@pytest.mark.parametrize("test", ["kruskal_wallis", "linear_trend"])
def test_by_cohort_equals_each_cohort_alone(spark, test):
    one = long_rows(spark).withColumn("course_code", F.lit("c1"))
    other = {"A": (1, [3, 1, 4, 1, 5]), "B": (2, [9, 2, 6, 5, 3]), "D": (4, [5, 8, 9, 7])}
    two = long_rows(spark, groups=other).withColumn("course_code", F.lit("c2"))
    fn = getattr(T, test)
    stat = "kw_statistic" if test == "kruskal_wallis" else "statistic"
    p = "kw_p" if test == "kruskal_wallis" else "p_value"
    by = {r.course_code: r for r in fn(one.unionByName(two), by=["course_code"]).collect()}
    for code, part in (("c1", one), ("c2", two)):
        alone = fn(part).first()
        assert by[code][stat] == pytest.approx(alone[stat])
        assert by[code][p] == pytest.approx(alone[p])


def test_strict_mode_leaves_out_quarantined_rows(spark, sf001, scratch):
    loose = analysis.run_analysis(spark, sf001, os.path.join(scratch, "loose"))
    strict = analysis.run_analysis(spark, sf001, os.path.join(scratch, "strict"), strict=True)
    total = lambda p: spark.read.parquet(p).agg(F.sum("segment_count")).first()[0]
    chosen = {r.path for r in analysis.match_files(spark, sf001).collect() if r.path}
    uses = {}
    for r in analysis.match_files(spark, sf001).collect():
        if r.path:
            uses[r.path] = uses.get(r.path, 0) + 1
    quarantined = analysis.quarantine_score_rows(spark, sf001).where("reason is not null").collect()
    dropped = sum(uses[r.source_path] for r in quarantined if r.source_path in chosen)
    assert dropped > 0
    assert total(loose["01"]) - total(strict["01"]) == dropped

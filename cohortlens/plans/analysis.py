"""Score analysis jobs over a data folder.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame.  ``analyse_cohort_scores`` is the
whole job: it writes the result tables 00-07 and returns table 01.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import scores as S
from cohortlens.operators import stats as T
from cohortlens.session import materialize, read_table, work_dir
from cohortlens.sources.scores import COUNT_COLUMNS, chosen_export_rows, list_exports


# ---------------------------------------------------------------- building blocks


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return S.match_files(read_table(spark, base, "assignments"), read_table(spark, base, "score_files"))


def _segments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_segments")


def _tagged(spark: SparkSession, base: str) -> DataFrame:
    return S.tag_scores(_segments(spark, base), materialize(_matches(spark, base)))


def _accumulated(spark: SparkSession, base: str) -> DataFrame:
    """Accumulated submissions, checkpointed: every later step and size check reads them once."""
    return materialize(S.accumulate_segments(S.validate_scores(_tagged(spark, base))))


def _named(spark: SparkSession, base: str) -> DataFrame:
    """Accumulated rows with pseudonyms and composites (identifiers still present)."""
    return S.add_composites(S.pseudonymize(_accumulated(spark, base)))


def _table01(spark: SparkSession, base: str) -> DataFrame:
    return S.submissions_table(_accumulated(spark, base))


def _long(spark: SparkSession, base: str) -> DataFrame:
    """Long rows of table 01, which is stored: statistics read it several times."""
    return S.melt_metrics(materialize(_table01(spark, base)))


def _unnamed(spark: SparkSession, base: str) -> DataFrame:
    """Long rows without pseudonyms, for statistics that do not tell students apart."""
    return S.melt_metrics(S.add_composites(_accumulated(spark, base)))


# ---------------------------------------------------------------- file matching


def match_files(spark: SparkSession, base: str) -> DataFrame:
    """Table 00: the export chosen for each catalogue assignment."""
    return _matches(spark, base)


def missing_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue assignments with no matching export."""
    return S.missing_assignments(_matches(spark, base))


def superseded_exports(spark: SparkSession, base: str) -> DataFrame:
    """Listed exports that no assignment uses, with reasons and row counts."""
    return S.superseded_exports(
        read_table(spark, base, "score_files"),
        _matches(spark, base),
        read_table(spark, base, "assignments").dropDuplicates(),
        read_table(spark, base, "score_segments"),
    )


def compare_exports(spark: SparkSession, base: str) -> DataFrame:
    """Submissions that the newest export of an assignment adds, drops or scores anew."""
    return S.compare_exports(*(read_table(spark, base, t) for t in ("assignments", "score_files", "score_segments")))


# ---------------------------------------------------------------- score rows


def scan_score_csv(spark: SparkSession, base: str) -> DataFrame:
    """Parsed export rows with NaN turned into NULL."""
    return S.scan_score_rows(read_table(spark, base, "score_segments"))


def tag_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score rows of chosen exports with cohort and catalogue columns."""
    t = _tagged(spark, base)
    first = ["course_code", "term", "assignment_order", "assignment_name", "source_file", "filename", "segment", "wc"]
    return t.select(*first, *[c for c in t.columns if c not in first])


def union_scores(spark: SparkSession, base: str) -> DataFrame:
    """All chosen exports' rows aligned by column name."""
    return tag_scores(spark, base)


def validate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chosen score rows after the required-column and empty-input checks."""
    v = S.validate_scores(_tagged(spark, base))
    first = ["course_code", "term", "assignment_order", "filename", "segment", "wc"]
    return v.select(*first, *[c for c in v.columns if c not in first])


def clean_column_names(spark: SparkSession, base: str) -> DataFrame:
    """Original and cleaned name of each score_segments column."""
    from cohortlens.functions.naming import clean_names

    cols = read_table(spark, base, "score_segments").columns
    rows = [(i + 1, o, c) for i, (o, c) in enumerate(zip(cols, clean_names(cols)))]
    return spark.createDataFrame(rows, "position int, original string, clean string")


def select_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Requested metrics available in score_segments (plus composites), in order."""
    seg = read_table(spark, base, "score_segments")
    available = S.metric_columns(seg) + list(S.COMPOSITES)
    chosen = S.select_metrics(available)
    return spark.createDataFrame([(i + 1, m) for i, m in enumerate(chosen)], "position int, metric string")


def label_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Display label of each metric column of score_segments and each composite."""
    seg = read_table(spark, base, "score_segments")
    names = [m for m in S.metric_columns(seg)] + [c for c in S.COMPOSITES if c not in seg.columns]
    df = spark.createDataFrame([(m,) for m in names], "metric string")
    return df.select("metric", S.metric_label(F.col("metric")).alias("metric_label"))


def extract_student_id(spark: SparkSession, base: str) -> DataFrame:
    """Student id of each distinct scored file name."""
    seg = read_table(spark, base, "score_segments").select("filename").distinct()
    return seg.where(F.col("filename").isNotNull()).select(
        "filename", S.student_id(F.col("filename")).alias("original_student_id")
    )


def duplicate_score_rows(spark: SparkSession, base: str) -> DataFrame:
    """Score rows that occur more than once, identical in every column."""
    seg = read_table(spark, base, "score_segments")
    groups = seg.groupBy(*seg.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("source_path", "filename", "segment", "wc", "copies")


def quarantine_score_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every score row with the first reason it is unusable, or NULL.

    The unusable rows are also stored, in this job's own output folder.  They
    name the scored files and so the students; no other job writes them.
    """
    seg = read_table(spark, base, "score_segments")
    checked = S.quarantine(seg)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output_dir(spark, base, 'quarantine')}/rows")
    return checked.select("source_path", "filename", "segment", "wc", "reason")


# ---------------------------------------------------------------- accumulation


def accumulate_segments(spark: SparkSession, base: str) -> DataFrame:
    """One row per submitted file and assignment with weighted metric means."""
    acc = _accumulated(spark, base)
    return acc.select(
        *S.COHORT, "assignment_order", "assignment_name", "filename", "original_student_id",
        "segment_count", "wc", *[m for m in S.SCORE_METRICS if m in acc.columns],
    )


def pseudonymize(spark: SparkSession, base: str) -> DataFrame:
    """The id map: cohort, original id, 'Student n'.  Never written to result tables."""
    return S.pseudonym_map(_accumulated(spark, base))


def add_composites(spark: SparkSession, base: str) -> DataFrame:
    """Composite metrics per accumulated submission."""
    acc = S.add_composites(_accumulated(spark, base))
    return acc.select(*S.COHORT, "assignment_order", "filename", *S.COMPOSITES)


def drop_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Accumulated submissions without original ids, file names or paths."""
    t = _table01(spark, base)
    first = ["course_code", "term", "assignment_order", "anon_student_id", "segment_count", "wc", "analytic"]
    return t.select(*first, *[c for c in t.columns if c not in first])


def accumulated_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Table 01: accumulated, pseudonymised submissions with composites."""
    return _table01(spark, base)


def melt_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Long (submission, metric, value) rows of the analysed metrics."""
    return _long(spark, base)


def repeat_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Students with more than one scored file for one assignment."""
    acc = _accumulated(spark, base)
    g = acc.groupBy(*S.COHORT, "assignment_order", "original_student_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("filename")).alias("filenames")
    )
    return g.where(F.col("n_files") >= 2)


def approx_cohort_students(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact submissions and approximate distinct students per cohort (HyperLogLog++)."""
    acc = _accumulated(spark, base)
    return acc.groupBy(*S.COHORT).agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.approx_count_distinct("original_student_id", rsd).alias("approx_students"),
    )


# ---------------------------------------------------------------- statistics


def assignment_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Accumulated submissions per assignment."""
    return T.assignment_coverage(_table01(spark, base))


def describe_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Table 02: descriptive statistics per assignment and metric, all cohorts together."""
    return T.describe_metrics(_long(spark, base))


def describe_metrics_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics per cohort, assignment and metric."""
    d = T.describe_metrics(_long(spark, base), by=S.COHORT)
    return d.select(
        *S.COHORT, "assignment_order", "assignment_name", "metric", "n_texts", "n_students",
        "mean", "median", "sd", "iqr", "min", "max",
    )


def approx_describe_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics with approximate quartiles."""
    return T.approx_describe_metrics(_long(spark, base))


def zscore_profile(spark: SparkSession, base: str) -> DataFrame:
    """Table 06 columns: assignment means standardised within each metric."""
    z = T.zscore_profile(T.assignment_means(_unnamed(spark, base)))
    return z.select("assignment_order", "assignment_name", "metric", "mean", "z_mean")


def zscore_profile_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Assignment means standardised within each cohort and metric."""
    z = T.zscore_profile(T.assignment_means(_unnamed(spark, base), by=S.COHORT), by=S.COHORT)
    return z.select(*S.COHORT, "assignment_order", "metric", "mean", "z_mean")


def kruskal_wallis(spark: SparkSession, base: str) -> DataFrame:
    """Table 03: Kruskal-Wallis per metric across assignment names, BH across metrics."""
    return T.kruskal_wallis(_long(spark, base))


def kruskal_wallis_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis per cohort and metric, BH within cohort."""
    k = T.kruskal_wallis(_long(spark, base), by=S.COHORT)
    return k.select(*S.COHORT, "metric", "kw_statistic", "kw_p", "kw_p_fdr")


def adjust_bh(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis raw and BH-adjusted p-values."""
    return T.kruskal_wallis(_long(spark, base)).select("metric", "kw_p", "kw_p_fdr")


def order_results(spark: SparkSession, base: str) -> DataFrame:
    """Kruskal-Wallis tests ranked by adjusted p (NULLs last), then metric."""
    k = T.kruskal_wallis(_long(spark, base))
    return T.order_tests(k, "kw_p_fdr").select("position", "metric", "kw_p_fdr")


def linear_trend(spark: SparkSession, base: str) -> DataFrame:
    """Table 04: slope of value on assignment order per metric, BH across metrics."""
    return T.linear_trend(_long(spark, base))


def linear_trend_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Linear trend per cohort and metric, BH within cohort."""
    t = T.linear_trend(_long(spark, base), by=S.COHORT)
    return t.select(*S.COHORT, "metric", "estimate", "std_error", "statistic", "p_value", "p_fdr")


def pairwise_wilcoxon(spark: SparkSession, base: str) -> DataFrame:
    """Table 05: rank-sum tests between assignment pairs per base metric."""
    return T.pairwise_wilcoxon(_long(spark, base))


def pairwise_wilcoxon_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Rank-sum tests between each cohort's assignments per base metric, BH within cohort and metric."""
    return T.pairwise_wilcoxon(_long(spark, base), by=S.COHORT)


def student_progress(spark: SparkSession, base: str) -> DataFrame:
    """Each student's mean and trend relative to the class, per metric."""
    return T.student_progress(_long(spark, base), by=S.COHORT)


def correlation_long_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """The metric correlation square of each cohort as long rows."""
    return T.correlation_long(_table01(spark, base), by=S.COHORT)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Table 07: Pearson correlations of the 12 analysed metrics."""
    return T.correlation_matrix(_table01(spark, base))


def correlation_long(spark: SparkSession, base: str) -> DataFrame:
    """All ordered metric pairs with r and labels, for heatmaps."""
    return T.correlation_long(_table01(spark, base))


def mean_profile(spark: SparkSession, base: str, family: str = "both") -> DataFrame:
    """Assignment means per metric family, in order."""
    return T.mean_profile(T.assignment_means(_unnamed(spark, base)), family)


def violin_density(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density curves per base metric and assignment name."""
    return T.violin_density(_long(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics per base metric and assignment name."""
    return T.box_stats(_long(spark, base))


def box_stats_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics per cohort, base metric and assignment name, for per-course charts."""
    return T.box_stats(_long(spark, base), by=S.COHORT)


def violin_density_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density curves per cohort, base metric and assignment name."""
    return T.violin_density(_long(spark, base), by=S.COHORT)


def slugify(spark: SparkSession, base: str) -> DataFrame:
    """File-safe label of each assignment name."""
    a = read_table(spark, base, "assignments")
    return a.select(*S.COHORT, "assignment_order", S.slugify(F.col("assignment_name")).alias("slug"))


# ---------------------------------------------------------------- the whole job

RESULT_TABLES = [
    ("00", "file_lookup"),
    ("01", "accumulated"),
    ("02", "descriptives"),
    ("03", "kruskal_wallis"),
    ("04", "trends"),
    ("05", "pairwise_tests"),
    ("06", "zscores"),
    ("07", "correlations"),
]


def output_dir(spark: SparkSession, base: str, job: str) -> str:
    """Stable output folder of ``job`` for the data folder ``base`` (reruns overwrite it)."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/cohortlens/{job}/{tag}"


def run_analysis(
    spark: SparkSession, base: str, out: str, fmt: str = "parquet", strict: bool = False, workers: int = 4
) -> dict[str, str]:
    """Analyse the score tables of ``base`` (see :func:`write_analysis`)."""
    return write_analysis(materialize(_matches(spark, base)), _segments(spark, base), out, fmt, strict, workers)


def write_analysis(
    matches: DataFrame,
    segments: DataFrame,
    out: str,
    fmt: str = "parquet",
    strict: bool = False,
    workers: int = 4,
    metrics: list[str] | None = None,
) -> dict[str, str]:
    """Analyse score rows and write tables 00-07 under ``out``, replacing older outputs.

    ``metrics`` are the score columns that table 01 keeps and table 02
    describes; by default the usual ones.

    Table 01 is written first and read back, so every statistic starts from
    the stored table instead of recomputing the accumulation.  Tables 02-05
    and 07 only read table 01, so they are submitted from ``workers``
    threads and Spark runs their jobs side by side; table 06 follows the
    descriptives it standardises.  With ``strict``, score rows with a
    quarantine reason are kept out of the accumulation.  Neither they nor the
    id map are written; paths in table 00 are cut to base names.
    """
    spark = segments.sparkSession
    missing = S.missing_assignments(matches)
    if strict:
        segments = S.quarantine(segments).where(F.col("reason").isNull()).drop("reason")
    tagged = S.validate_scores(S.tag_scores(segments, matches))
    accumulated = materialize(S.accumulate_segments(tagged, metrics))
    paths: dict[str, str] = {}

    def save(no: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{no}_{name}"
        paths[no] = path
        if fmt == "csv":  # text may not survive a way through CSV unchanged, so nothing is read back
            df = materialize(df)
            keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
            df.write.mode("overwrite").options(header=True, nullValue="NA", **keep).csv(path)
            return df
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    lookup = matches.withColumn("path", F.col("file_name")).drop("file_name")
    save("00", "file_lookup", lookup)
    missing.write.mode("overwrite").parquet(f"{out}/missing_assignments")
    table01 = save("01", "accumulated", S.submissions_table(accumulated, metrics))
    long = S.melt_metrics(table01)
    every = long if metrics is None else S.melt_metrics(table01, [*metrics, *S.COMPOSITES])

    def descriptives_and_zscores() -> None:
        described = save("02", "descriptives", T.describe_metrics(every).orderBy("metric", "assignment_order"))
        save("06", "zscores", T.zscore_profile(described))

    tasks = [
        descriptives_and_zscores,
        lambda: save("05", "pairwise_tests", T.pairwise_wilcoxon(long)),
        lambda: save("03", "kruskal_wallis", T.kruskal_wallis(long).orderBy(F.asc_nulls_last("kw_p_fdr"), "metric")),
        lambda: save("07", "correlations", T.correlation_matrix(table01)),
        lambda: save("04", "trends", T.linear_trend(long).orderBy(F.asc_nulls_last("p_fdr"), "metric")),
    ]
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for done in [pool.submit(t) for t in tasks]:
            done.result()
    return paths


def analyse_export_folder(spark: SparkSession, folder: str, assignments: DataFrame, out: str) -> DataFrame:
    """Analyse a folder of CSV score exports; returns each submission's value of every metric.

    ``folder`` has one sub-folder '<course_code>_<term>' per cohort.  Every
    numeric column of the chosen exports but segment and word count is a
    metric.  Tables 00-07 go to ``out``, as well as the assignments without an
    export; none of them names a student, a scored file or a full path.
    """
    matches = materialize(S.match_files(assignments, list_exports(spark, folder, assignments)))
    rows = chosen_export_rows(spark, folder, matches)
    metrics = [c for c, kind in rows.dtypes if kind == "double" and c not in COUNT_COLUMNS]
    paths = write_analysis(matches, rows, out, metrics=metrics)
    long = S.melt_metrics(spark.read.parquet(paths["01"]), [*metrics, *S.COMPOSITES])
    return long.select(
        *S.COHORT, "assignment_order", "assignment_name", "anon_student_id", "segment_count", "wc", "metric", "value"
    )


def analyse_cohort_scores(spark: SparkSession, base: str) -> DataFrame:
    """Whole analysis job; returns table 01 as written."""
    out = output_dir(spark, base, "analysis")
    paths = run_analysis(spark, base, out)
    return spark.read.parquet(paths["01"])


def write_result_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write tables 00-07 as CSV (NULL as 'NA') and report the rows of each."""
    out = output_dir(spark, base, "result_tables")
    paths = run_analysis(spark, base, out, fmt="csv")
    counts = []
    for no, name in RESULT_TABLES:
        n = spark.read.option("header", True).option("multiLine", True).csv(paths[no]).count()
        counts.append((no, name, n))
    return spark.createDataFrame(counts, "table_no string, name string, rows bigint")


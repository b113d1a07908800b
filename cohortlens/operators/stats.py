"""Group statistics on long (group, metric, value) rows.

Every statistic takes optional ``by`` columns (for example the cohort) that
join its grouping key, so the same code describes all courses together or each
course on its own.

Scale notes: moments, counts and regression sums are ordinary partial
aggregations.  Ranks (Kruskal-Wallis, Wilcoxon) and exact quantiles go through
:mod:`cohortlens.operators.ranking`, which works on value histograms and cuts
large keys into value ranges, so no metric is ever ranked in one task.
P-values are computed after aggregation, on one row per test.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortlens.functions.distributions import chi2_upper, normal_two_sided, t_two_sided
from cohortlens.operators.ranking import exact_quantiles, null_safe_join, pair_rank_sums, rank_sums
from cohortlens.operators.scores import ANALYSED_METRICS, BASE_METRICS, COMPOSITES, metric_label
from cohortlens.session import broadcast_if_small, materialize

ASSIGNMENT = ["assignment_order", "assignment_name", "short_name", "due_date"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _moments(long: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per ``keys``, 'metric' among them: texts, distinct students, mean, SD, min, max and ``more`` aggregates.

    Students are told apart once for all metrics of a submission, with a flag for each metric.
    """
    moments = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_texts"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"), *more,
    )
    metrics = sorted(r.metric for r in long.select("metric").where("metric is not null").distinct().collect())
    tasks = [k for k in keys if k != "metric"]
    flags = [F.max(F.col("metric") == m).alias(f"_m{i}") for i, m in enumerate(metrics)]
    students = long.where("anon_student_id is not null").groupBy(*tasks, "anon_student_id").agg(F.count(F.lit(1)), *flags)
    counts = students.groupBy(*tasks).agg(F.count(F.lit(1)), *(F.count_if(f"_m{i}").alias(f"_m{i}") for i in range(len(metrics))))
    each = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(f"_m{i}").alias("n_students")) for i, m in enumerate(metrics)))
    if not metrics:
        return moments.withColumn("n_students", F.lit(0).cast("long"))
    out = null_safe_join(moments, counts.select(*tasks, F.inline(each)), keys, "left")
    return out.withColumn("n_students", F.coalesce("n_students", F.lit(0)))


def describe_metrics(long: DataFrame, by: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """Per (by, assignment, metric): texts, distinct students, mean, median, SD, IQR, min, max.

    Quantiles interpolate linearly at (n - 1) p and are exact (see :mod:`ranking`).
    """
    keys = (by or []) + (group if group is not None else ASSIGNMENT) + ["metric"]
    quarts = exact_quantiles(long, keys, "value", QUARTILES)
    out = null_safe_join(_moments(long, keys), quarts, keys, "left")
    return out.select(
        *keys,
        metric_label(F.col("metric")).alias("metric_label"),
        "n_texts",
        "n_students",
        "mean",
        "median",
        "sd",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        "min",
        "max",
    )


def assignment_means(long: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``mean`` per (by, assignment, metric), for profiles that need no other statistic."""
    keys = (by or []) + ASSIGNMENT + ["metric"]
    means = long.groupBy(*keys).agg(F.avg("value").alias("mean"))
    return means.select(*keys, metric_label(F.col("metric")).alias("metric_label"), "mean")


def approx_describe_metrics(long: DataFrame, by: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """``describe_metrics`` with approximate quartiles (rank error at most n / accuracy)."""
    keys = (by or []) + ASSIGNMENT + ["metric"]
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = _moments(long, keys, q.alias("_q"))
    return out.select(
        *keys,
        "n_texts",
        "n_students",
        "mean",
        F.col("_q")[1].alias("median"),
        "sd",
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        "min",
        "max",
    )


def zscore_profile(means: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``z_mean``: the assignment mean standardised within (by, metric) by the
    unweighted mean and sample SD of the means; NULL when that SD is NULL or 0.

    The window holds one row per assignment of a metric, a catalogue-sized group.
    """
    w = Window.partitionBy(*(by or []), "metric")
    m = F.avg("mean").over(w)
    s = F.stddev_samp("mean").over(w)
    return means.withColumn("z_mean", F.when(s > 0, (F.col("mean") - m) / s))


def student_progress(long: DataFrame, by: list[str]) -> DataFrame:
    """Per (by, student, metric): mean and trend of the student's values relative to the class.

    A student's value for an assignment is the mean over their submissions; the
    class mean of those values is taken off, as assignments differ in how they
    score.  ``slope`` is by assignment order, NULL with fewer than 2 orders.
    """
    task = [*by, "assignment_order", "assignment_name", "metric"]
    own = materialize(long.groupBy(*task, "anon_student_id").agg(F.avg("value").alias("value")))
    classes = broadcast_if_small(materialize(own.groupBy(*task).agg(F.avg("value").alias("class_mean"))))
    relative = null_safe_join(own, classes, task).withColumn("relative", F.col("value") - F.col("class_mean"))
    order = F.col("assignment_order").cast("double")
    progress = relative.groupBy(*by, "anon_student_id", "metric").agg(
        F.count(F.lit(1)).alias("n_assignments"),
        F.avg("relative").alias("mean_relative"),
        F.regr_slope("relative", order).alias("slope"),
        (F.min(order) < F.max(order)).alias("several"),
    )
    return progress.withColumn("slope", F.when(F.col("several"), F.col("slope"))).drop("several")


def assignment_coverage(accumulated: DataFrame) -> DataFrame:
    """Accumulated submissions per assignment; assignments without data do not appear."""
    return accumulated.groupBy(
        "course_code", "term", "assignment_order", "assignment_name", "short_name"
    ).agg(F.count(F.lit(1)).alias("n_texts"))


def adjust_bh(df: DataFrame, family: list[str], p: str, out: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each family.

    q(i) = min(1, min over j >= i of m p(j) / j) over the m non-null p sorted
    ascending; tied p get the same q and NULL p stays NULL.  Families are sets
    of tests (metrics, or one metric's pairs), so each window is small.
    """
    fam = Window.partitionBy(*family) if family else Window.partitionBy()
    rank_w = (Window.partitionBy(*family) if family else Window.partitionBy()).orderBy(
        F.col(p).asc_nulls_last()
    )
    staged = df.withColumn("_m", F.count(p).over(fam)).withColumn("_i", F.row_number().over(rank_w))
    down = (Window.partitionBy(*family) if family else Window.partitionBy()).orderBy(
        F.col("_i").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adj = F.min(F.col("_m") * F.col(p) / F.col("_i")).over(down)
    return staged.withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), adj))).drop("_m", "_i")


def kruskal_wallis(long: DataFrame, by: list[str] | None = None, group: str = "assignment_name") -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across groups per (by, metric), its p-value and BH.

    Guard: fewer than 6 values, 2 groups or 2 distinct values gives NULL H and p.
    """
    by = by or []
    keys = by + ["metric"]
    per_group = rank_sums(long, keys, "value", group)
    per_key = per_group.groupBy(*keys).agg(
        F.sum("n_i").alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("r_i") * F.col("r_i") / F.col("n_i")).alias("s"),
        F.sum("ties").alias("ties"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 6) & (F.col("k") >= 2) & (F.col("lo") < F.col("hi"))
    h = (F.lit(12.0) / (n * (n + 1)) * F.col("s") - 3 * (n + 1)) / (1 - F.col("ties") / (n * n * n - n))
    stat = F.when(ok, F.greatest(F.lit(0.0), h))
    tested = per_key.select(*keys, stat.alias("kw_statistic"), (F.col("k") - 1).alias("_df")).withColumn(
        "kw_p", chi2_upper(F.col("kw_statistic"), F.col("_df"))
    )
    out = adjust_bh(tested, by, "kw_p", "kw_p_fdr")
    return out.select(*by, "metric", metric_label(F.col("metric")).alias("metric_label"), "kw_statistic", "kw_p", "kw_p_fdr")


def linear_trend(long: DataFrame, by: list[str] | None = None, x: str = "assignment_order") -> DataFrame:
    """OLS slope of value on ``x`` per (by, metric), fitted on submission rows.

    b = Sxy/Sxx, se = sqrt(max(0, Syy - Sxy^2/Sxx)/(n-2)/Sxx), two-sided t
    test with n-2 df; a perfect fit gives NULL statistic and p 0.  Guard:
    fewer than 6 values, 2 distinct x or 2 distinct values gives NULLs.
    """
    by = by or []
    keys = by + ["metric"]
    xv = F.col(x).cast("double")
    sums = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.regr_sxx("value", xv).alias("sxx"),
        F.regr_syy("value", xv).alias("syy"),
        F.regr_sxy("value", xv).alias("sxy"),
        F.min(xv).alias("x_lo"),
        F.max(xv).alias("x_hi"),
        F.min("value").alias("y_lo"),
        F.max("value").alias("y_hi"),
    )
    ok = (F.col("n") >= 6) & (F.col("x_lo") < F.col("x_hi")) & (F.col("y_lo") < F.col("y_hi"))
    b = F.col("sxy") / F.col("sxx")
    resid = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    se = F.sqrt(resid / (F.col("n") - 2) / F.col("sxx"))
    fitted = sums.select(
        *keys,
        F.lit(x).alias("_term"),
        F.when(ok, b).alias("estimate"),
        F.when(ok, se).alias("std_error"),
        (F.col("n") - 2).alias("_df"),
    ).withColumn("statistic", F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error")))
    p = F.when(F.col("std_error") == 0, F.lit(0.0)).otherwise(t_two_sided(F.col("statistic"), F.col("_df")))
    tested = fitted.withColumn("p_value", p)
    out = adjust_bh(tested, by, "p_value", "p_fdr")
    term = [] if "term" in by else [F.col("_term").alias("term")]
    return out.select(
        *by, "metric", metric_label(F.col("metric")).alias("metric_label"),
        *term, "estimate", "std_error", "statistic", "p_value", "p_fdr",
    )


def pairwise_wilcoxon(
    long: DataFrame, metrics: list[str] | None = None, group: str = "assignment_name", by: list[str] | None = None, block: int = 16
) -> DataFrame:
    """Two-sided rank-sum test (normal approximation, continuity correction) for
    every pair of groups within each metric, BH within the metric.

    Ranks are those within the pair's values; see :func:`ranking.pair_rank_sums`,
    which compares each group with ``block`` others at a time.  Guard: fewer
    than 6 values or 2 groups in a metric gives one row with only the metric set.
    """
    by = by or []
    metrics = BASE_METRICS if metrics is None else metrics
    tests_of = [*by, "metric"]
    data = long.where(F.col("metric").isin(metrics)).select(*tests_of, group, "value")
    # Names come from the assignment catalogue, which does not grow with the data.
    groups = data.groupBy(*tests_of, group).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("_test", F.dense_rank().over(Window.orderBy(*tests_of)))
    groups = materialize(groups.withColumn("_i", F.row_number().over(Window.partitionBy("_test").orderBy(group)) - 1))
    numbered = null_safe_join(data, broadcast_if_small(groups.drop("n")), [*tests_of, group]).select("_test", "_i", "value")
    sums = pair_rank_sums(numbered, "_test", "value", "_i", block)
    own = groups.join(sums.where("a = b").select("_test", F.col("a").alias("_i"), "ties"), ["_test", "_i"])
    end = lambda side, no: own.select("_test", F.col("_i").alias(side), F.col(group).alias(f"group{no}"), F.col("n").cast("double").alias(f"n{no}"), F.col("ties").alias(f"t{no}"))
    keys = groups.select("_test", *tests_of).distinct()
    pairs = sums.where("a < b").join(end("b", 1), ["_test", "b"]).join(end("a", 2), ["_test", "a"]).join(keys, "_test")
    n1, n2 = F.col("n1"), F.col("n2")
    nn = n1 + n2
    d = F.col("above") - n1 * n2 / 2
    var = n1 * n2 / 12 * (nn + 1 - (F.col("t1") + F.col("t2") + F.col("ties")) / (nn * (nn - 1)))
    z = (d - F.signum(d) * 0.5) / F.sqrt(var)
    tests = pairs.where(var > 0).select(*tests_of, "group1", "group2", normal_two_sided(z).alias("p"))
    enough = (F.col("_n") >= 6) & (F.col("_k") >= 2)
    guard = groups.groupBy(*tests_of).agg(F.sum("n").alias("_n"), F.count(group).alias("_k"))
    tested = adjust_bh(null_safe_join(tests, guard.where(enough).select(*tests_of), tests_of, "left_semi"), tests_of, "p", "p_fdr")
    failed = guard.where(~enough).select(
        *tests_of,
        F.lit(None).cast("string").alias("group1"),
        F.lit(None).cast("string").alias("group2"),
        F.lit(None).cast("double").alias("p_fdr"),
    )
    out = tested.select(*tests_of, "group1", "group2", "p_fdr").unionByName(failed)
    return out.select(*by, "metric", metric_label(F.col("metric")).alias("metric_label"), "group1", "group2", "p_fdr")


def _pair_moments(wide: DataFrame, metrics: list[str], pairs: list[tuple[int, int]], by: list[str]) -> DataFrame:
    """Per (by, a, b) and partition: size, ends, means and centred sums of the rows where metrics a and b are both present."""
    first, second = np.array(pairs, int).reshape(-1, 2).T
    names = ["n", "x_lo", "x_hi", "y_lo", "y_hi", "mx", "my", "sxx", "syy", "sxy"]

    def moments(values, present):
        ok = present[:, first] & present[:, second]
        n = ok.sum(axis=0).astype(float)

        def centred(v):  # values are taken from the smallest, so that equal ones give exactly 0
            low, high = np.where(ok, v, np.inf).min(axis=0), np.where(ok, v, -np.inf).max(axis=0)
            base = np.where(n > 0, low, 0)
            above = np.where(ok, v - base, 0)
            mean = above.sum(axis=0) / np.maximum(n, 1)
            return low, high, base + mean, np.where(ok, above - mean, 0)

        (x_lo, x_hi, mx, x), (y_lo, y_hi, my, y) = centred(values[:, first]), centred(values[:, second])
        return [n, x_lo, x_hi, y_lo, y_hi, mx, my, (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)]

    def merged(s, t):
        share = t[0] / np.maximum(s[0] + t[0], 1)
        dx, dy, weight = t[5] - s[5], t[6] - s[6], s[0] * share
        ends = [np.minimum(s[1], t[1]), np.maximum(s[2], t[2]), np.minimum(s[3], t[3]), np.maximum(s[4], t[4])]
        return [s[0] + t[0], *ends, s[5] + dx * share, s[6] + dy * share,
                s[7] + t[7] + dx * dx * weight, s[8] + t[8] + dy * dy * weight, s[9] + t[9] + dx * dy * weight]

    def summed(batches):
        found = {}
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, len(batch), 2000)):
                columns = part.columns[len(by):]
                values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in columns])
                present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
                rows = defaultdict(list)
                for i, key in enumerate(zip(*(c.to_pylist() for c in part.columns[: len(by)])) if by else []):
                    rows[key].append(i)
                for key, chosen in rows.items() if by else [((), slice(None))]:
                    new = moments(values[chosen], present[chosen])
                    found[key] = merged(found[key], new) if key in found else new
        for key, sums in found.items():
            keys = [pa.array([k] * len(pairs), t) for k, t in zip(key, kinds)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(first, pa.int32()), pa.array(second, pa.int32()), *map(pa.array, sums)], [*by, "i", "j", *names])

    data = wide.select(*by, *[F.col(m).cast("double").alias(f"_m{k}") for k, m in enumerate(metrics)])
    kinds = [to_arrow_type(data.schema[c].dataType) for c in by]
    types = [*[(c, data.schema[c].dataType) for c in by], ("i", IntegerType()), ("j", IntegerType()), *[(c, DoubleType()) for c in names]]
    sums = data.mapInArrow(summed, StructType([StructField(*t) for t in types])).where("n > 0")
    name = lambda i: F.element_at(F.array(*[F.lit(m) for m in metrics]), F.col(i) + 1)
    return sums.select(*by, name("i").alias("a"), name("j").alias("b"), *names)


def correlation_long(wide: DataFrame, metrics: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of metrics over rows where both are non-null.

    Every partition of the table gives one row of centred sums per unordered
    pair, so the exchange is tiny whatever the row count; these are merged by
    their distance from the common mean, which keeps them numerically stable.
    r is NULL with fewer than 2 complete pairs or a constant side; the diagonal
    is 1 where defined.  Both orders of each pair are returned.
    """
    by = by or []
    metrics = [m for m in (ANALYSED_METRICS if metrics is None else metrics) if m in wide.columns]
    pairs = list(itertools.combinations_with_replacement(range(len(metrics)), 2))
    pair = Window.partitionBy(*by, "a", "b")  # one row per partition of the table
    n = F.col("n")
    off = lambda m: F.col(m) - F.sum(n * F.col(m)).over(pair) / F.sum(n).over(pair)
    apart = _pair_moments(wide, metrics, pairs, by).withColumns({"dx": off("mx"), "dy": off("my")})
    total = lambda s, x, y: F.sum(F.col(s) + n * F.col(x) * F.col(y))
    varies = lambda v: F.min(f"{v}_lo") < F.max(f"{v}_hi")
    sums = apart.groupBy(*by, "a", "b").agg(
        F.sum(n).alias("n"),
        F.when(varies("x"), total("sxx", "dx", "dx")).otherwise(0.0).alias("sxx"),
        F.when(varies("y"), total("syy", "dy", "dy")).otherwise(0.0).alias("syy"),
        total("sxy", "dx", "dy").alias("sxy"),
    )
    # Pairs without any complete row still get a (NULL) result.
    grid = F.array(*[F.struct(F.lit(metrics[i]).alias("a"), F.lit(metrics[j]).alias("b")) for i, j in pairs])
    keys = wide.select(*by).distinct() if by else wide.sparkSession.range(1).select()
    full = keys.select(*by, F.inline(grid)).join(sums, by + ["a", "b"], "left")
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    defined = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.when(
        F.col("a") == F.col("b"), F.when(defined, F.lit(1.0))
    ).otherwise(F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))))
    both = F.array(
        F.struct(F.col("a").alias("metric_x"), F.col("b").alias("metric_y")),
        F.struct(F.col("b").alias("metric_x"), F.col("a").alias("metric_y")),
    )
    mirrored = full.select(*by, r.alias("r"), F.explode(F.array_distinct(both)).alias("_p"))
    out = mirrored.select(*by, "_p.metric_x", "_p.metric_y", "r")
    return out.select(
        *by, "metric_x", "metric_y", "r",
        metric_label(F.col("metric_x")).alias("label_x"),
        metric_label(F.col("metric_y")).alias("label_y"),
    )


def correlation_matrix(wide: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Square correlation table: ``metric`` then one column per metric, rows in metric order."""
    metrics = [m for m in (ANALYSED_METRICS if metrics is None else metrics) if m in wide.columns]
    long = correlation_long(wide, metrics)
    order = F.create_map(*[F.lit(x) for i, m in enumerate(metrics) for x in (m, i)])
    square = long.groupBy("metric_x").pivot("metric_y", metrics).agg(F.first("r"))
    return square.orderBy(F.element_at(order, F.col("metric_x"))).select(
        F.col("metric_x").alias("metric"), *[F.col(m).cast("double").alias(m) for m in metrics]
    )


def mean_profile(means: DataFrame, family: str = "both") -> DataFrame:
    """Assignment means per metric for the base family, the composites or both."""
    families = {"base": BASE_METRICS, "composite": list(COMPOSITES), "both": BASE_METRICS + list(COMPOSITES)}
    if family not in families:
        raise ValueError("family must be 'base', 'composite' or 'both'")
    fam = F.when(F.col("metric").isin(BASE_METRICS), "base").otherwise("composite")
    return means.where(F.col("metric").isin(families[family])).select(
        fam.alias("family"), "assignment_order", "short_name", "metric", "metric_label", "mean"
    )


def order_tests(tests: DataFrame, p: str) -> DataFrame:
    """Tests with ``position``: rank by ``p`` ascending, NULLs last, then metric (binary)."""
    w = Window.orderBy(F.col(p).asc_nulls_last(), F.col("metric"))
    return tests.select(F.row_number().over(w).cast("int").alias("position"), "*")


def _plot_groups(long: DataFrame, group: str, by: list[str] | None = None) -> DataFrame:
    """Base-metric rows of metrics with at least 6 values in at least 2 groups,
    minus groups holding a single value.

    Per-group tables in the chart statistics (this one, fences, bandwidths)
    hold one row per (by, base metric, group name).  They are broadcast behind a
    row count, as a large group would meet its row in one task otherwise.
    """
    by = by or []
    base = long.where(F.col("metric").isin(BASE_METRICS))
    sizes = base.groupBy(*by, "metric", group).agg(F.count(F.lit(1)).alias("_g"))
    per_metric = sizes.groupBy(*by, "metric").agg(F.sum("_g").alias("_n"), F.count(F.lit(1)).alias("_k"))
    ok = per_metric.where((F.col("_n") >= 6) & (F.col("_k") >= 2)).select(*by, "metric")
    keep = broadcast_if_small(materialize(sizes.join(ok, by + ["metric"]).where(F.col("_g") > 1).select(*by, "metric", group)))
    return base.join(keep, by + ["metric", group])


def box_stats(long: DataFrame, group: str = "assignment_name", by: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier counts per (by, metric, group)."""
    by = by or []
    data = _plot_groups(long, group, by)
    keys = by + ["metric", group]
    q = exact_quantiles(data, keys, "value", QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    joined = data.select(*keys, "value").join(broadcast_if_small(materialize(fences)), keys)
    whiskers = joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper"),
        F.count_if((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf"))).alias("n_outliers"),
    )
    return whiskers.select(
        *by, "metric", F.col(group).alias("assignment_name"), "q1", "median", "q3", "lower", "upper", "n_outliers"
    )


GRID_POINTS = 512
_BINS_PER_BW = 40
_KERNEL_REACH = 8.0


def violin_density(long: DataFrame, group: str = "assignment_name", by: list[str] | None = None) -> DataFrame:
    """Gaussian kernel density on a 512-point grid per (base metric, group).

    Bandwidth 0.9 min(sd, IQR/1.34) n^(-1/5) with the usual fallbacks; grid
    from min - 3 bw to max + 3 bw.  Values are linearly binned on a grid of
    bw/40 (error far below 1e-3 of the peak) and each bin adds its kernel to
    the points within 8 bw, so the work per group is bounded by the grid,
    not by the number of values.
    """
    by = by or []
    data = _plot_groups(long, group, by)
    keys = by + ["metric", group]
    q = exact_quantiles(data, keys, "value", {"q1": 0.25, "q3": 0.75})
    mom = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.first(F.abs(F.col("value"))).alias("absx"),
    )
    g = mom.join(q, keys)
    lo_bw = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    base_bw = (
        F.when(lo_bw > 0, lo_bw)
        .when(F.col("sd") > 0, F.col("sd"))
        .when(F.col("absx") > 0, F.col("absx"))
        .otherwise(F.lit(1.0))
    )
    params = g.select(
        *keys,
        "n",
        (F.lit(0.9) * base_bw * F.pow(F.col("n").cast("double"), -0.2)).alias("bw"),
        "lo",
        "hi",
    ).select(
        *keys, "n", "bw",
        (F.col("lo") - 3 * F.col("bw")).alias("x0"),
        ((F.col("hi") - F.col("lo") + 6 * F.col("bw")) / (GRID_POINTS - 1)).alias("dx"),
        (F.col("bw") / _BINS_PER_BW).alias("delta"),
    )
    pos = (F.col("value") - F.col("x0")) / F.col("delta")
    binned = data.select(*keys, "value").join(params, keys).select(
        *keys, "bw", "x0", "dx", "delta", F.floor(pos).alias("_b"), (pos - F.floor(pos)).alias("_f")
    )
    weights = binned.select(
        *keys, "bw", "x0", "dx", "delta",
        F.inline(F.array(
            F.struct(F.col("_b").alias("bin"), (1 - F.col("_f")).alias("w")),
            F.struct((F.col("_b") + 1).alias("bin"), F.col("_f").alias("w")),
        )),
    ).groupBy(*keys, "bw", "x0", "dx", "delta", "bin").agg(F.sum("w").alias("w"))
    centre = F.col("x0") + F.col("bin") * F.col("delta")
    reach = _KERNEL_REACH * F.col("bw")
    j_lo = F.greatest(F.lit(0), F.ceil((centre - reach - F.col("x0")) / F.col("dx")).cast("int"))
    j_hi = F.least(F.lit(GRID_POINTS - 1), F.floor((centre + reach - F.col("x0")) / F.col("dx")).cast("int"))
    spread = weights.where(F.col("w") > 0).select(
        *keys, "bw", "x0", "dx", "w", centre.alias("c"),
        F.explode(F.when(j_lo <= j_hi, F.sequence(j_lo, j_hi)).otherwise(F.array().cast("array<int>"))).alias("point"),
    )
    x = F.col("x0") + F.col("point") * F.col("dx")
    z = (x - F.col("c")) / F.col("bw")
    sums = spread.groupBy(*keys, "point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_s"))
    grid = params.select(*keys, "n", "bw", "x0", "dx", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("point"))
    out = grid.join(sums, keys + ["point"], "left")
    norm = F.col("n") * F.col("bw") * F.lit((2 * 3.141592653589793) ** 0.5)
    return out.select(
        *by,
        "metric",
        F.col(group).alias("assignment_name"),
        F.col("point").cast("int").alias("point"),
        (F.col("x0") + F.col("point") * F.col("dx")).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / norm).alias("density"),
    )

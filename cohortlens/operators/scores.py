"""Score exports to accumulated, pseudonymised submissions.

Flow: ``match_files`` picks one export per catalogue assignment, ``tag_scores``
attaches the catalogue to the export's rows, ``accumulate_segments`` reduces
segments to one row per submitted file, ``pseudonymize`` replaces student ids,
``add_composites`` derives group means and ``melt_metrics`` gives the long
(submission, metric, value) rows every statistic reads.

Scale notes: the catalogue and the file listing are configuration-sized and do
not grow with the data, so the match table is broadcast behind a row-count
check.  Accumulation is one hash aggregation keyed by file, with map-side
partial aggregation, so a skewed export (one journal with many segments) does
not concentrate in one task.  Pseudonyms use the exact bucketed dense rank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlens.functions.text import base_name
from cohortlens.operators.ranking import dense_rank
from cohortlens.session import broadcast_if_small, materialize

# Score columns of the exports, in table order.
SCORE_METRICS = [
    "analytic", "tone", "perception", "insight", "cause", "allure", "curiosity", "prosocial",
    "cognition", "clout", "social", "lifestyle", "work", "space", "cogproc", "authentic",
]

# The metrics analysed by default.
BASE_METRICS = ["analytic", "tone", "perception", "insight", "cause", "allure", "curiosity", "prosocial"]

# Composite metrics: unweighted mean of the listed parts, added in this order.
# 'cogproc' is a different measure from 'cognition' and is not part of 'thinking'.
COMPOSITES = {
    "thinking": ["analytic", "cognition"],
    "social_leadership": ["clout", "social"],
    "work_lifestyle": ["lifestyle", "work"],
    "experiential": ["perception", "space", "tone"],
}

ANALYSED_METRICS = BASE_METRICS + list(COMPOSITES)

# Display labels of known metrics; others are title-cased.
METRIC_LABELS = {
    "analytic": "Analytic",
    "tone": "Tone",
    "perception": "Perception",
    "insight": "Insight",
    "cause": "Cause",
    "allure": "Allure",
    "curiosity": "Curiosity",
    "prosocial": "Prosocial",
    "cognition": "Cognition",
    "cogproc": "Cognition",
    "clout": "Clout",
    "social": "Social",
    "lifestyle": "Lifestyle",
    "work": "Work",
    "space": "Space",
    "thinking": "Thinking",
    "social_leadership": "Social Leadership",
    "work_lifestyle": "Work & Lifestyle",
    "experiential": "Experiential",
}

CATALOGUE_COLUMNS = [
    "assignment_order", "assignment_name", "short_name", "due_date", "file_pattern", "exam_mapping_note",
]
COHORT = ["course_code", "term"]
SUBMISSION_KEY = COHORT + ["assignment_order", "filename"]
TAG_COLUMNS = COHORT + ["assignment_order", "assignment_name", "short_name", "due_date", "exam_mapping_note"]

# Columns that are never metrics even when numeric.
NON_METRIC = {"segment", "wc", "assignment_order", "segment_count", "length", "modification_time"}


def metric_label(metric: Column) -> Column:
    """Display label: the fixed label, else each word capitalised, underscores kept."""
    mapping = F.create_map(*[F.lit(x) for kv in METRIC_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, metric), F.initcap(metric))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def metric_columns(df: DataFrame, exclude: set[str] | None = None) -> list[str]:
    """Numeric columns of ``df`` that can be metrics, in column order."""
    skip = NON_METRIC | (exclude or set())
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def select_metrics(available: list[str], requested: list[str] | None = None) -> list[str]:
    """Requested metrics that are available, in requested order; others are skipped."""
    wanted = ANALYSED_METRICS if requested is None else requested
    have = set(available)
    return [m for m in wanted if m in have]


def scan_score_rows(segments: DataFrame) -> DataFrame:
    """Parsed export rows with NaN metric values turned into NULL."""
    doubles = {f.name for f in segments.schema.fields if f.dataType.typeName() in ("double", "float")}
    return segments.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in segments.columns])


def _ranked_exports(catalogue: DataFrame, score_files: DataFrame) -> DataFrame:
    """Every export that could serve an assignment, with ``_rn`` 1 for the one to use, 2 for the next and so on."""
    name = base_name(F.col("path"))
    files = score_files.select(
        *COHORT, "path", "modification_time", name.alias("file_name")
    ).where(F.lower("file_name").endswith(".csv") & ~F.col("file_name").startswith("~$"))
    cands = catalogue.join(broadcast_if_small(files), COHORT).where(
        F.regexp_like(F.col("file_name"), F.concat(F.lit("(?i)"), F.col("file_pattern")))
    )
    w = Window.partitionBy(*COHORT, "assignment_order", "assignment_name").orderBy(
        F.col("modification_time").desc(), F.col("path")
    )
    return cands.withColumn("_rn", F.row_number().over(w))


def match_files(assignments: DataFrame, score_files: DataFrame) -> DataFrame:
    """For each catalogue row, the newest export whose base name matches its pattern.

    Candidates share the cohort, end in '.csv' (any case), do not start with
    '~$' and contain a case-insensitive match of ``file_pattern``.  Ties on time
    go to the smaller path.  ``shared_file`` marks a file chosen by more than
    one assignment of the cohort.
    """
    catalogue = assignments.dropDuplicates()
    best = _ranked_exports(catalogue, score_files).where("_rn = 1")
    chosen = catalogue.join(
        best.select(*COHORT, "assignment_order", "assignment_name", "path", "file_name"),
        COHORT + ["assignment_order", "assignment_name"],
        "left",
    )
    shared = Window.partitionBy(*COHORT, "path")
    return chosen.select(
        *COHORT,
        *CATALOGUE_COLUMNS,
        "path",
        "file_name",
        F.when(F.col("path").isNotNull(), F.count(F.lit(1)).over(shared) > 1).alias("shared_file"),
    )


def compare_exports(assignments: DataFrame, score_files: DataFrame, segments: DataFrame) -> DataFrame:
    """What the export in use changes against the one before it, per submission.

    One row per pair of exports and scored file: ``change`` is 'added',
    'removed', 'rescored' or 'same', and ``changed`` names the metrics that
    differ (NULL for files that only one export has).  Relative differences up
    to 1e-9 are none.  Assignments with one export give no rows.
    """
    newest = _ranked_exports(assignments.dropDuplicates(), score_files)
    which = lambda n: F.min(F.when(F.col("_rn") == n, F.col("path")))
    pairs = newest.groupBy(*COHORT, "assignment_order", "assignment_name").agg(which(1).alias("path"), which(2).alias("previous_path"))
    pairs = materialize(pairs.where("previous_path is not null").select("path", "previous_path").distinct())

    used = pairs.select(F.explode(F.array("path", "previous_path")).alias("source_path")).distinct()
    rows = segments.join(broadcast_if_small(used), "source_path", "left_semi")
    values = rows.groupBy("source_path", "filename").agg(*_submission_values(SCORE_METRICS))
    whole = values.select("source_path", "filename", F.struct("segment_count", "wc", *SCORE_METRICS).alias("v"))
    side = lambda path, name: pairs.join(whole.withColumnRenamed("source_path", path), path).withColumnRenamed("v", name)
    both = side("path", "new").join(side("previous_path", "old"), ["path", "previous_path", "filename"], "full")

    def differs(metric: str) -> Column:
        new, old = F.col(f"new.{metric}"), F.col(f"old.{metric}")
        close = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(new), F.abs(old))
        return ~F.coalesce(close, new.isNull() & old.isNull())

    changed = F.array_compact(F.array(*(F.when(differs(m), F.lit(m)) for m in sorted(SCORE_METRICS))))
    counts_differ = (F.col("new.segment_count") != F.col("old.segment_count")) | (F.col("new.wc") != F.col("old.wc"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(counts_differ | (F.size(changed) > 0), "rescored").otherwise("same")
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.select("path", "previous_path", "filename", change.alias("change"), F.when(in_both, changed).alias("changed"))


def missing_assignments(matches: DataFrame) -> DataFrame:
    """Catalogue rows without a matching export."""
    return matches.where(F.col("path").isNull()).select(
        *COHORT, "assignment_order", "assignment_name", "short_name", "file_pattern"
    )


def superseded_exports(score_files: DataFrame, matches: DataFrame, assignments: DataFrame, segments: DataFrame) -> DataFrame:
    """Listed exports that no assignment uses, with a reason and their row count."""
    chosen = matches.where(F.col("path").isNotNull()).select("path").distinct()
    unused = score_files.join(broadcast_if_small(chosen), "path", "left_anti")
    name = base_name(F.col("path"))
    patterns = assignments.select(*COHORT, "file_pattern").distinct()
    matched_any = (
        unused.join(patterns, COHORT)
        .where(F.regexp_like(name, F.concat(F.lit("(?i)"), F.col("file_pattern"))))
        .select("path")
        .distinct()
        .withColumn("_pattern_hit", F.lit(True))
    )
    counts = segments.groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    out = unused.join(matched_any, "path", "left").join(counts, "path", "left")
    reason = (
        F.when(name.startswith("~$"), "lock")
        .when(~F.lower(name).endswith(".csv"), "not_csv")
        .when(F.col("_pattern_hit"), "older")
        .otherwise("unmatched")
    )
    return out.select(
        "path", *COHORT, reason.alias("reason"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def tag_scores(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach cohort and catalogue data to the rows of each chosen export.

    Inner join on the export path: a file chosen by two assignments gives its
    rows once per assignment; rows of unused exports drop out.  NaN metrics
    become NULL and ``source_file`` is the export's base name.
    """
    chosen = matches.where(F.col("path").isNotNull()).select(
        F.col("path").alias("source_path"), *TAG_COLUMNS
    )
    rows = scan_score_rows(segments)
    tagged = rows.join(broadcast_if_small(chosen), "source_path")
    return tagged.select(*TAG_COLUMNS, base_name(F.col("source_path")).alias("source_file"), *rows.columns)


def union_scores(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def validate_scores(rows: DataFrame) -> DataFrame:
    """Fail on no rows or no filename / wc column; default a missing segment to 1."""
    missing = [c for c in ("filename", "wc") if c not in rows.columns]
    if missing:
        raise ValueError(f"score rows lack required column(s): {', '.join(missing)}")
    if rows.isEmpty():
        raise ValueError("no score rows found for any assignment")
    if "segment" not in rows.columns:
        return rows.withColumn("segment", F.lit(1))
    return rows.withColumn("segment", F.coalesce(F.col("segment"), F.lit(1)))


def student_id(filename: Column) -> Column:
    """Prefix before the first '_' or '.'; the whole name when that prefix is empty."""
    return F.coalesce(F.regexp_substr(filename, F.lit(r"^[^_.]+")), filename)


def _submission_values(metrics: list[str]) -> list[Column]:
    """Aggregates over the segments of a submission: ``segment_count``, ``wc`` and word-weighted metric means."""
    wc = F.col("wc")
    aggs = [F.count(F.lit(1)).alias("segment_count"), F.coalesce(F.sum(wc), F.lit(0)).alias("wc")]
    for m in metrics:
        x = nan_to_null(F.col(m))
        ok = x.isNotNull() & wc.isNotNull() & (wc > 0)
        aggs.append(
            F.try_divide(F.sum(F.when(ok, x * wc)), F.sum(F.when(ok, wc)).cast("double")).alias(m)
        )
    return aggs


def accumulate_segments(tagged: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per (cohort, assignment, file): segment count, words, weighted means.

    ``segment_count`` counts rows (repeats included), ``wc`` sums words with
    NULL as 0, and each metric is sum(x * wc) / sum(wc) over rows with a value
    and wc > 0, NULL when no row qualifies.
    """
    metrics = metrics if metrics is not None else [m for m in SCORE_METRICS if m in tagged.columns]
    keys = TAG_COLUMNS[:3] + ["assignment_name", "short_name", "due_date", "exam_mapping_note", "filename"]
    out = tagged.groupBy(*keys).agg(*_submission_values(metrics))
    return out.select(
        *COHORT,
        "assignment_order",
        "assignment_name",
        "short_name",
        "due_date",
        "exam_mapping_note",
        "filename",
        student_id(F.col("filename")).alias("original_student_id"),
        "segment_count",
        "wc",
        *metrics,
    )


def pseudonym_map(accumulated: DataFrame) -> DataFrame:
    """Distinct (cohort, original id) with 'Student n', n the dense rank within the cohort.

    Binary string order, case-sensitive, no trimming.  Computed with the
    bucketed dense rank, so a very large cohort is not ranked in one task.
    """
    ranked = dense_rank(accumulated, COHORT, ["original_student_id"], "_n")
    return ranked.select(
        *COHORT,
        "original_student_id",
        F.concat(F.lit("Student "), F.col("_n").cast("string")).alias("anon_student_id"),
    )


def pseudonymize(accumulated: DataFrame, id_map: DataFrame | None = None) -> DataFrame:
    """Add ``anon_student_id`` to accumulated rows (a shuffle join on cohort and id)."""
    id_map = id_map if id_map is not None else pseudonym_map(accumulated)
    return accumulated.join(id_map, COHORT + ["original_student_id"], "left")


def row_mean(parts: list[Column]) -> Column:
    """Mean of the non-null values, added in the given order; NULL if none."""
    total = reduce(lambda a, b: a + b, [F.coalesce(p, F.lit(0.0)) for p in parts])
    n = reduce(lambda a, b: a + b, [F.when(p.isNotNull(), 1).otherwise(0) for p in parts])
    return F.when(n > 0, total / n)


def add_composites(df: DataFrame, composites: dict[str, list[str]] | None = None) -> DataFrame:
    """Add each composite as the row mean of its parts that exist in ``df``."""
    composites = COMPOSITES if composites is None else composites
    cols = []
    for name, parts in composites.items():
        present = [F.col(p) for p in parts if p in df.columns]
        cols.append((row_mean(present) if present else F.lit(None).cast("double")).alias(name))
    return df.select("*", *cols)


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Remove original ids, file names and source paths."""
    return df.drop("original_student_id", "filename", "source_file", "source_path")


def accumulated_table(tagged: DataFrame) -> DataFrame:
    """Table 01 from tagged score rows (see :func:`submissions_table`)."""
    return submissions_table(accumulate_segments(tagged))


def submissions_table(acc: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Table 01: accumulated, pseudonymised submissions with composites, ids removed."""
    named = pseudonymize(acc)
    metrics = metrics if metrics is not None else [m for m in SCORE_METRICS if m in acc.columns]
    return add_composites(drop_identifiers(named)).select(
        *TAG_COLUMNS[:3],
        "assignment_name",
        "short_name",
        "due_date",
        "exam_mapping_note",
        "segment_count",
        "wc",
        *metrics,
        "anon_student_id",
        *COMPOSITES,
    )


def melt_metrics(accumulated: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Long rows (submission, metric, value) for the analysed metrics, NULL values dropped."""
    metrics = select_metrics(accumulated.columns, metrics)
    ids = [
        c
        for c in TAG_COLUMNS[:3] + ["assignment_name", "short_name", "due_date", "exam_mapping_note",
                                    "anon_student_id", "segment_count", "wc"]
        if c in accumulated.columns
    ]
    long = accumulated.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, metrics, "metric", "value"
    )
    return long.where(F.col("value").isNotNull()).withColumn("metric_label", metric_label(F.col("metric")))


def slugify(text: Column) -> Column:
    """Runs of characters outside ASCII letters and digits to '_', one edge '_' removed."""
    return F.regexp_replace(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), r"^_|_\z", "")


def quarantine(segments: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Add ``reason``: why a score row is unusable, or NULL when it is usable.

    The first of: 'no_filename' (NULL or blank), 'no_wc', 'negative_wc',
    'no_metrics' (every metric NULL or NaN).
    """
    metrics = metrics if metrics is not None else [m for m in SCORE_METRICS if m in segments.columns]
    any_metric = reduce(lambda a, b: a | b, [nan_to_null(F.col(m)).isNotNull() for m in metrics], F.lit(False))
    reason = (
        F.when(F.col("filename").isNull() | (F.trim(F.col("filename")) == ""), "no_filename")
        .when(F.col("wc").isNull(), "no_wc")
        .when(F.col("wc") < 0, "negative_wc")
        .when(~any_metric, "no_metrics")
    )
    return segments.withColumn("reason", reason)

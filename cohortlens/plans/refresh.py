"""Cohort results that grow during a term, with pseudonyms that never change.

A state folder holds three tables that are only appended to: ``students``, the
id map, apart from the ``submissions`` it hides names in, and ``exports``, which
lists what each run took in.  A run counts once its one file of ``exports`` is
there, the last thing it writes.  What a stopped run has left is never read, so
the next run simply starts again from the last one that counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import scores as S
from cohortlens.operators.ranking import dense_rank
from cohortlens.session import broadcast_if_small, materialize

ASSIGNMENT = [*S.COHORT, "assignment_order", "assignment_name"]
EXPORTS = "course_code string, term string, assignment_order int, assignment_name string, path string, modification_time timestamp, number long, run string"
SUBMISSIONS = (
    "course_code string, term string, assignment_order int, assignment_name string, segment_count long, wc long, "
    + ", ".join(f"{m} double" for m in S.SCORE_METRICS)
    + ", student long, run string"
)
STUDENTS = "course_code string, term string, original_student_id string, student long, run string"


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table of the state folder; none before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest(exports: DataFrame) -> DataFrame:
    """The export that each assignment's current results come from."""
    newest = Window.partitionBy(*ASSIGNMENT).orderBy(F.desc("number"))
    return exports.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def refresh_scores(assignments: DataFrame, score_files: DataFrame, segments: DataFrame, state: str) -> int:
    """Take exports that are new since the last run into the results in ``state``; returns how many.

    Only rows of new exports are read.  They replace the submissions of their
    assignments.  Students not seen before get the next free numbers of their
    cohort, in binary order of their ids.  Runs on one folder must not overlap.
    """
    spark, run = segments.sparkSession, uuid.uuid4().hex
    exports = materialize(_appended(spark, f"{state}/exports", EXPORTS))
    times = score_files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    matches = S.match_files(assignments, score_files).where("path is not null").join(times, "path")
    known = _latest(exports).select(*ASSIGNMENT, "path", "modification_time")
    fresh = materialize(matches.join(known, known.columns, "left_anti"))
    taken = fresh.select(*known.columns).distinct()
    n = taken.count()
    if not n:
        return 0

    accumulated = materialize(S.accumulate_segments(S.tag_scores(segments, fresh)))
    runs = exports.select("run").distinct()
    named = _appended(spark, f"{state}/students", STUDENTS).join(broadcast_if_small(runs), "run", "left_semi").drop("run")
    ids = [*S.COHORT, "original_student_id"]
    unseen = accumulated.select(*ids).distinct().join(named, ids, "left_anti")
    free = named.groupBy(*S.COHORT).agg(F.max("student").alias("last"))
    number = (F.col("student") + F.coalesce("last", F.lit(0))).alias("student")
    added = dense_rank(unseen, S.COHORT, ["original_student_id"], "student").join(free, S.COHORT, "left").select(*ids, number)
    added = materialize(added)
    added.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{state}/students")

    hidden = accumulated.join(named.union(added), ids).withColumn("run", F.lit(run))
    columns = [c.split()[0] for c in SUBMISSIONS.split(", ")]
    hidden.select(*(c for c in columns if c in hidden.columns)).write.mode("append").partitionBy("run").parquet(f"{state}/submissions")
    last = exports.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    # One file: it is there or it is not.
    taken.withColumns({"number": F.lit(last + 1).cast("long"), "run": F.lit(run)}).coalesce(1).write.mode("append").parquet(f"{state}/exports")
    return n


def current_scores(spark: SparkSession, state: str) -> DataFrame:
    """Submissions of every assignment's latest export, with lasting pseudonyms."""
    current = _latest(_appended(spark, f"{state}/exports", EXPORTS)).select(*ASSIGNMENT, "run").distinct()
    stored = _appended(spark, f"{state}/submissions", SUBMISSIONS).join(broadcast_if_small(current), [*ASSIGNMENT, "run"], "left_semi")
    name = F.concat(F.lit("Student "), F.col("student")).alias("anon_student_id")
    return stored.select(*ASSIGNMENT, name, "segment_count", "wc", *S.SCORE_METRICS)

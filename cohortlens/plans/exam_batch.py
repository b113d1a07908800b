"""What became of every file of an exam batch, from upload to the questions found."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import base_name, normalize_text
from cohortlens.operators.segment import questions_found
from cohortlens.plans.analysis import output_dir
from cohortlens.plans.splitting import FIRST_QUESTION, LAST_QUESTION, split_corpus
from cohortlens.session import read_table, spread
from cohortlens.sources import documents as D
from cohortlens.sources.texts import folder_of, in_course_folder


def trace_uploads(uploads: DataFrame, out: str, pdf_pages: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """One row per upload: path, format, outcome, conversion status and missing questions.

    Outcomes, the first that holds: 'subfolder', not directly in a course
    folder; 'other_format', neither PDF nor DOCX; 'failed', unreadable;
    'superseded', the corpus keeps another upload of that folder and stem;
    'no_answers', 'incomplete' or 'complete' by the questions found.  Failed and
    almost empty files go to ``out``/problems with their reasons.  Files are
    decoded once; everything after works on the stored texts.
    """
    spark = uploads.sparkSession
    D.convert_documents(D.decode_documents(uploads, pdf_pages)).write.mode("overwrite").parquet(f"{out}/converted")
    converted = spark.read.parquet(f"{out}/converted")
    converted.where("status != 'succeeded'").select("path", "format", "status", "message").write.mode("overwrite").parquet(f"{out}/problems")

    readable = converted.where("status != 'failed'")
    texts = readable.select("path", F.col("stem").alias("student_file"), normalize_text(F.col("text")).alias("text"))
    found = questions_found(split_corpus(texts), FIRST_QUESTION, LAST_QUESTION).select("path", "n_found", "missing")
    kept = D.corpus_paths(converted).withColumn("kept", F.lit(True))
    traced = converted.select("path", "status").join(found, "path", "left").join(kept, "path", "left")

    name = base_name(F.col("path"))
    listed = uploads.select("path", F.when(name.contains("."), F.nullif(F.lower(F.substring_index(name, ".", -1)), F.lit(""))).alias("format"))
    outcome = (
        F.when(~in_course_folder(), "subfolder")
        .when(F.col("status").isNull(), "other_format")
        .when(F.col("status") == "failed", "failed")
        .when(F.col("kept").isNull(), "superseded")
        .when(F.col("n_found") == 0, "no_answers")
        .when(F.size("missing") > 0, "incomplete")
        .otherwise("complete")
    )
    split = outcome.isin("no_answers", "incomplete", "complete")
    return listed.join(traced, "path", "left").select("path", "format", outcome.alias("outcome"), "status", F.when(split, F.col("missing")).alias("missing"))


def check_exam_batch(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every uploaded exam file, whatever its name or content."""
    return trace_uploads(spread(read_table(spark, base, "exam_uploads")), output_dir(spark, base, "exam_batch"))

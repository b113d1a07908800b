"""Document conversion jobs over a data folder.

``convert_submissions`` is the whole job: uploads to a text corpus, a status
row per file and a summary.  ``incremental_conversion`` does the same work in
committed batches that survive a stop.  The per-stage tables are exposed too.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.analysis import output_dir
from cohortlens.session import read_table, run_dir, spread
from cohortlens.sources import documents as D
from cohortlens.sources import sinks

STATUS_COLUMNS = ["path", "stem", "format", "status", "message", "body_chars"]


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "exam_uploads"))


def _converted(spark: SparkSession, base: str) -> DataFrame:
    return D.convert_documents(D.decode_documents(_uploads(spark, base)))


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """PDF and DOCX uploads directly in a course folder."""
    return D.scan_documents(_uploads(spark, base))


def extract_docx_text(spark: SparkSession, base: str) -> DataFrame:
    """Body text of each DOCX upload, or ok = false when it cannot be read."""
    dec = D.decode_documents(_uploads(spark, base).where(F.lower("path").endswith(".docx")))
    return dec.where(F.col("format") == "docx").select("path", "ok", "text")


def extract_pdf_text(spark: SparkSession, base: str) -> DataFrame:
    """Page texts of each PDF upload under '--- Page N ---' lines."""
    dec = D.decode_documents(_uploads(spark, base).where(F.lower("path").endswith(".pdf")))
    return dec.where(F.col("format") == "pdf").select("path", "ok", "text")


def convert_documents(spark: SparkSession, base: str) -> DataFrame:
    """Status, message, text and body characters per uploaded document."""
    return _converted(spark, base).select(
        "path", "stem", "format", "status", "message", "text", "body_chars"
    )


def flag_low_text(spark: SparkSession, base: str) -> DataFrame:
    """Low-text flag and body characters of converted documents."""
    return D.flag_low_text(_converted(spark, base))


def conversion_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts per format and status, and the reason for every warned or failed file."""
    return D.conversion_summary(_converted(spark, base))


def stem_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Uploads sharing folder and stem, with the format the corpus keeps."""
    uploads = _uploads(spark, base)
    shared = D.shared_stems(uploads)
    return D.stem_conflicts(D.convert_documents(D.decode_documents(uploads.join(shared, "path", "left_semi"))))


def run_conversion(spark: SparkSession, uploads: DataFrame, out: str) -> dict[str, str]:
    """Convert ``uploads`` and write status rows, corpus and summary under ``out``.

    The converted rows (with text) are written once and read back, so the
    decoder runs once per file whatever the number of sinks.
    """
    paths = {k: f"{out}/{k}" for k in ("converted", "status", "corpus", "summary")}
    D.convert_documents(D.decode_documents(uploads)).write.mode("overwrite").parquet(paths["converted"])
    converted = spark.read.parquet(paths["converted"])
    converted.select(*STATUS_COLUMNS).write.mode("overwrite").parquet(paths["status"])
    sinks.write_text_corpus(D.corpus_choice(converted).drop("path"), paths["corpus"])
    D.conversion_summary(converted).write.mode("overwrite").parquet(paths["summary"])
    return paths


def convert_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Whole conversion job; returns the status rows as written."""
    paths = run_conversion(spark, _uploads(spark, base), output_dir(spark, base, "conversion"))
    return spark.read.parquet(paths["status"])


def write_text_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus (one text per folder and stem) and return what was written."""
    paths = run_conversion(spark, _uploads(spark, base), output_dir(spark, base, "corpus"))
    return spark.read.parquet(paths["corpus"])


# ---------------------------------------------------------------- restartable conversion


def incremental_convert(
    spark: SparkSession,
    uploads: DataFrame,
    state_dir: str,
    batch_files: int = 50_000,
    max_batches: int | None = None,
) -> DataFrame:
    """Convert only files not yet recorded, in committed batches; return the status table.

    State lives in ``state_dir/batches/batch=<n>``: each batch is one Spark
    write, so it is either committed whole or absent.  A file is pending when
    its (path, modification_time) is not recorded; a newer version of a known
    path is converted again and replaces the older rows.  Contents of pending
    files are read from ``uploads`` once, dealt into batches in the shared work
    folder.  ``max_batches`` stops early, as a crash after a committed batch would.
    """
    batches_dir = f"{state_dir}/batches"
    version = ["path", "modification_time"]
    pending = D.scan_documents(uploads).select(*version)
    try:
        done = spark.read.parquet(batches_dir)
    except AnalysisException as exc:  # no committed batch yet
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        first_batch = 0
    else:
        first_batch = done.agg(F.max("batch")).first()[0] + 1 if not done.isEmpty() else 1
        pending = pending.join(done.select(*version), version, "left_anti")
    n_batches = math.ceil(pending.count() / batch_files)
    if not first_batch:
        n_batches = max(n_batches, 1)  # without uploads, one batch without rows
    if not n_batches:
        return incremental_status(spark, state_dir)
    staged = f"{run_dir(spark, 'pending_uploads')}/files"
    bucket = F.pmod(F.xxhash64("path"), F.lit(n_batches)).alias("bucket")
    files = uploads.join(pending, version, "left_semi").select("*", bucket)
    files.write.partitionBy("bucket").parquet(staged)
    files = spark.read.schema(files.schema).parquet(staged)
    for i in range(n_batches if max_batches is None else min(n_batches, max_batches)):
        todo = files.where(F.col("bucket") == i).drop("bucket")
        rows = D.convert_documents(D.decode_documents(todo)).select(*STATUS_COLUMNS, "modification_time")
        rows.write.mode("overwrite").parquet(f"{batches_dir}/batch={first_batch + i}")
    return incremental_status(spark, state_dir)


def incremental_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest committed status row per path."""
    rows = spark.read.parquet(f"{state_dir}/batches")
    best = rows.groupBy("path").agg(
        F.max_by(F.struct(*[c for c in STATUS_COLUMNS if c != "path"]), F.struct("modification_time", "batch")).alias("r")
    )
    return best.select("path", *[F.col(f"r.{c}").alias(c) for c in STATUS_COLUMNS if c != "path"])


def incremental_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Restartable conversion of the uploads; a rerun converts only new or changed files."""
    state = output_dir(spark, base, "incremental_conversion")
    return incremental_convert(spark, _uploads(spark, base), state)

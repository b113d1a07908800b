"""Text splitting jobs over a data folder.

``split_answers`` is the whole job: text files to one row per (document,
question), plus the per-document JSON objects, the answers CSV and the
completeness report.  The other functions expose each stage as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import normalize_text as normalize_col
from cohortlens.functions.text import word_count
from cohortlens.operators import segment as G
from cohortlens.operators.ranking import exact_quantiles, null_safe_join, row_positions
from cohortlens.plans.analysis import output_dir
from cohortlens.sources import sinks
from cohortlens.sources.texts import folder_of, normalized_corpus
from cohortlens.sources.texts import scan_text_corpus as scan_corpus
from cohortlens.sources.texts import text_encoding_report as encoding_report
from cohortlens.session import read_table, spread

FIRST_QUESTION = 1
LAST_QUESTION = 7


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "exam_texts"))


def split_corpus(corpus: DataFrame, allow_skips: bool = False, markers: str = "compat") -> DataFrame:
    """Documents with their ``answers`` array (questions 1 to 7)."""
    return G.split_documents(corpus, "text", FIRST_QUESTION, LAST_QUESTION, allow_skips, markers)


def answer_rows(docs: DataFrame) -> DataFrame:
    """One row per answer: path, student_file, question, question_no, answer."""
    return G.explode_answers(docs, ["path", "student_file"]).select(
        "path", "student_file", "question", "question_no", "answer"
    )


def scan_text_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Text files decoded as UTF-8 (invalid bytes replaced)."""
    return scan_corpus(_texts(spark, base))


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Normalised text per file."""
    return scan_corpus(_texts(spark, base)).select("path", normalize_col(F.col("text")).alias("text"))


def text_encoding_report(spark: SparkSession, base: str) -> DataFrame:
    """What normalisation had to repair in each text file."""
    return encoding_report(_texts(spark, base))


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Kept lines of each normalised text with their original positions."""
    return G.text_lines(normalized_corpus(_texts(spark, base)))


def detect_markers(spark: SparkSession, base: str) -> DataFrame:
    """Question-marker candidates per line."""
    return G.detect_markers(normalized_corpus(_texts(spark, base)))


def split_strict(spark: SparkSession, base: str) -> DataFrame:
    """Answer boundaries accepting only the exact next number."""
    return G.split_boundaries(normalized_corpus(_texts(spark, base)), "text", FIRST_QUESTION, LAST_QUESTION, False)


def split_allow_skips(spark: SparkSession, base: str) -> DataFrame:
    """Answer boundaries accepting any larger number."""
    return G.split_boundaries(normalized_corpus(_texts(spark, base)), "text", FIRST_QUESTION, LAST_QUESTION, True)


def assemble_answers(spark: SparkSession, base: str) -> DataFrame:
    """Answer text per (document, question) from strict boundaries."""
    docs = split_corpus(normalized_corpus(_texts(spark, base)))
    return answer_rows(docs).select("path", "question", "question_no", "answer")


def answers(spark: SparkSession, base: str) -> DataFrame:
    """The split_answers rows without writing any files."""
    return answer_rows(split_corpus(normalized_corpus(_texts(spark, base))))


def answers_allow_skips(spark: SparkSession, base: str) -> DataFrame:
    """Answer rows when skipped question numbers are accepted."""
    return answer_rows(split_corpus(normalized_corpus(_texts(spark, base)), allow_skips=True))


def questions_found(spark: SparkSession, base: str) -> DataFrame:
    """Labels found per document, or 'none', and the missing numbers."""
    docs = split_corpus(normalized_corpus(_texts(spark, base)))
    return G.questions_found(docs, FIRST_QUESTION, LAST_QUESTION)


def explain_missing_questions(spark: SparkSession, base: str) -> DataFrame:
    """Texts whose answers end before the last question, with the line that probably explains it."""
    return G.explain_stops(normalized_corpus(_texts(spark, base)), "text", FIRST_QUESTION, LAST_QUESTION)


def sort_questions(spark: SparkSession, base: str) -> DataFrame:
    """Answers in document order, then natural question order, with global positions."""
    rows = answers(spark, base).select(
        "path", "student_file", "question", G.question_sort_key(F.col("question")).alias("sort_key")
    )
    ranked = row_positions(rows, ["student_file", "path", "sort_key", "question"])
    return ranked.select(F.col("position").cast("long"), "path", "student_file", "question", "sort_key")


def write_answers_json(spark: SparkSession, base: str) -> DataFrame:
    """Write JSON Lines keyed by document; return the per-document JSON objects."""
    out = output_dir(spark, base, "answers_json")
    docs = split_corpus(normalized_corpus(_texts(spark, base))).select("path", "student_file", "answers")
    docs.write.mode("overwrite").parquet(f"{out}/documents")
    stored = spark.read.parquet(f"{out}/documents")
    sinks.write_answers_json(stored, f"{out}/lines")
    return sinks.answers_json(stored)


def write_answers_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the answers CSV and return it read back, ordered by file then number."""
    rows = answers(spark, base)
    out = output_dir(spark, base, "answers_csv")
    sinks.write_answers_csv(rows, out)
    back = sinks.read_answers_csv(spark, out)
    return back.orderBy("student_file", G.question_sort_key(F.col("question")))


def answer_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Words per answer summarised per course folder and question."""
    rows = answers(spark, base).select(
        folder_of().alias("folder"), "question_no", "answer", word_count(F.col("answer")).alias("words")
    )
    keys = ["folder", "question_no"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.sum(F.when(F.col("answer") == "", 1).otherwise(0)).cast("long").alias("n_empty"),
        F.avg("words").alias("mean_words"),
        F.max("words").cast("long").alias("max_words"),
    )
    med = exact_quantiles(rows.withColumn("words", F.col("words").cast("double")), keys, "words", {"median_words": 0.5})
    return null_safe_join(stats, med, keys, "left").select(
        "folder", "question_no", "n_answers", "n_empty", "mean_words", "median_words", "max_words"
    )


def run_split(spark: SparkSession, base: str, out: str, texts: DataFrame | None = None) -> dict[str, str]:
    """Split every text file and write answers (parquet and CSV), JSON Lines and completeness.

    The split documents are written once and read back, so the three sinks
    do not re-split the texts.
    """
    texts = texts if texts is not None else _texts(spark, base)
    docs = split_corpus(normalized_corpus(texts)).select("path", "student_file", "answers")
    docs_path = f"{out}/documents"
    docs.write.mode("overwrite").parquet(docs_path)
    stored = spark.read.parquet(docs_path)
    rows = answer_rows(stored)
    paths = {
        "answers": f"{out}/answers",
        "answers_csv": f"{out}/answers_csv",
        "answers_json": f"{out}/answers_json",
        "questions_found": f"{out}/questions_found",
    }
    rows.write.mode("overwrite").parquet(paths["answers"])
    sinks.write_answers_csv(rows, paths["answers_csv"])
    sinks.write_answers_json(stored, paths["answers_json"])
    G.questions_found(stored, FIRST_QUESTION, LAST_QUESTION).write.mode("overwrite").parquet(paths["questions_found"])
    return paths


def split_answers(spark: SparkSession, base: str) -> DataFrame:
    """Whole splitting job; returns the answer rows as written."""
    paths = run_split(spark, base, output_dir(spark, base, "split"))
    return spark.read.parquet(paths["answers"])

"""Text answer files: reading, decoding and the repairs normalisation makes."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import INVISIBLE, base_name, normalize_text, strip_extension


def in_course_folder(path_col: str = "path"):
    """True for '<root>/<folder>/<name>': directly inside a course folder."""
    return F.size(F.split(F.col(path_col), "/")) == 3


def folder_of(path_col: str = "path"):
    """The course folder: the path part between the root folder and the base name."""
    return F.regexp_extract(F.col(path_col), r"^[^/]*/(.*)/[^/]*\z", 1)


def decode_utf8(content_col: str = "content"):
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.call_function("make_valid_utf8", F.col(content_col))


def scan_text_corpus(files: DataFrame) -> DataFrame:
    """Text files directly in a course folder whose name ends in '.txt' (any case).

    Input columns: path, content (binary).  Output: path, student_file (base
    name without the final extension) and text (decoded; a leading BOM is
    kept for normalisation to remove).
    """
    name = base_name(F.col("path"))
    return files.where(in_course_folder() & F.lower(name).endswith(".txt")).select(
        "path",
        strip_extension(name).alias("student_file"),
        decode_utf8().alias("text"),
    )


def relative_to(path, folder: str):
    """``path`` without the leading ``folder``, whatever scheme and authority either has."""
    root = urlparse(folder.rstrip("/")).path
    # Optional scheme and authority, then the folder's own path, quoted.
    return F.regexp_replace(path, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root + r"/\E", "")


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as ``path, modification_time, length, content``.

    ``path`` is relative to ``folder`` (for example
    ``texts/<course>/<name>.txt``), so the course-folder rules apply.
    ``binaryFile`` skips files whose names start with '_' or '.'.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        relative_to(F.col("path"), folder).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def normalized_corpus(texts: DataFrame) -> DataFrame:
    """``scan_text_corpus`` with the text normalised."""
    return scan_text_corpus(texts).withColumn("text", normalize_text(F.col("text")))


def text_encoding_report(texts: DataFrame) -> DataFrame:
    """Per text file: invalid bytes, invisible characters, CRs, no-break spaces, emptiness."""
    name = base_name(F.col("path"))
    decoded = decode_utf8()
    return texts.where(in_course_folder() & F.lower(name).endswith(".txt")).select(
        "path",
        (~F.call_function("is_valid_utf8", F.col("content"))).alias("invalid_bytes"),
        (F.length(decoded) - F.length(F.translate(decoded, INVISIBLE, "")))
        .cast("int")
        .alias("n_invisible"),
        (F.length(decoded) - F.length(F.translate(decoded, "\r", ""))).cast("int").alias("n_cr"),
        (F.length(decoded) - F.length(F.translate(decoded, "\u00a0", ""))).cast("int").alias("n_nbsp"),
        (F.octet_length("content") == 0).alias("empty"),
    )

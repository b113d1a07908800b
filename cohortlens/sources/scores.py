"""Score exports (CSV files written by the scoring program) to typed score rows.

Exports of different assignments may order or name their columns differently.
One pass over the files finds every header, executors clean the names, and the
driver sees only the distinct column names.  A second pass reads all files with
columns by position and picks each row's values by its own file's header, so any
number of layouts is one plan.  Null tokens become NULL, and a column is typed
by all its values: numbers when every value is one, else text.
"""

from __future__ import annotations

import csv
import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import naming
from cohortlens.operators.scores import COHORT, COMPOSITES
from cohortlens.session import broadcast_if_small, materialize
from cohortlens.sources.texts import relative_to

# Field values read as missing: empty, '.', 'NA' and 'NaN'.
NULL_TOKENS = ("", ".", "NA", "NaN")

# Columns that keep their text even when every value looks numeric, and those of whole numbers.
TEXT_COLUMNS = ("filename",)
COUNT_COLUMNS = ("segment", "wc")

# Names that only the analysis itself may give to columns.
DERIVED = ("source_file", "segment_count", "original_student_id", "anon_student_id", *COMPOSITES)

# Ship the name rules with the UDF itself, so executors need no installed package.
cloudpickle.register_pickle_by_value(naming)


def list_exports(spark: SparkSession, folder: str, assignments: DataFrame) -> DataFrame:
    """Files in the folders '<course_code>_<term>' of the catalogue's cohorts, without reading them.

    Output: path relative to ``folder``, modification_time, length, course_code
    and term.  Only the catalogue tells where a course code ends, so folders of
    other cohorts are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = files.select(relative_to(F.col("path"), folder).alias("path"), F.col("modificationTime").alias("modification_time"), "length")
    cohorts = assignments.select(*COHORT, F.concat_ws("_", *COHORT).alias("_folder")).distinct()
    name = F.element_at(F.split("path", "/"), -2)
    return listed.where(F.contains("path", F.lit("/"))).withColumn("_folder", name).join(broadcast_if_small(cohorts), "_folder").drop("_folder")


def _source_path() -> Column:
    """Path of the file that a row comes from; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("source_path")


def export_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(source_path, names): the cleaned column names in each file's first line; files without one are left out."""

    def names(header: pd.Series) -> pd.Series:
        return header.map(lambda line: naming.clean_names(next(csv.reader([line]), [])))

    lines = spark.read.text(paths).select(
        "value", F.monotonically_increasing_id().alias("at"), _source_path(), F.col("_metadata.file_block_start").alias("start")
    )
    first = lines.where("start = 0").groupBy("source_path").agg(F.min_by("value", "at").alias("header"))
    return first.select("source_path", F.pandas_udf(names, "array<string>")("header").alias("names"))


def _nulled(c: Column) -> Column:
    return F.when(~c.isin(*NULL_TOKENS), c)


def _typed(rows: DataFrame, names: list[str]) -> list[Column]:
    """Each column as text, double or, for counts without fractions, integer; one aggregation judges all."""
    numbers = {n: F.col(n).try_cast("double") for n in names if n not in TEXT_COLUMNS}
    parsed = rows.select(*numbers, *(x.alias(f"{n}__number") for n, x in numbers.items()))  # each value once
    number = lambda n: F.col(f"{n}__number")
    flags = [F.max(F.col(n).isNotNull() & number(n).isNull()).alias(f"{n}__text") for n in numbers]
    flags += [F.max(number(n) != F.floor(number(n))).alias(f"{n}__fraction") for n in numbers if n in COUNT_COLUMNS]
    found = parsed.agg(*flags).first() if flags else {}
    out = []
    for n in names:
        if n not in numbers or found[f"{n}__text"]:
            out.append(F.col(n))
        elif n in COUNT_COLUMNS and not found[f"{n}__fraction"]:
            out.append(numbers[n].cast("long").alias(n))
        else:
            out.append(F.nanvl(numbers[n], F.lit(None).cast("double")).alias(n))
    return out


def read_score_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed score rows of the given export files, one row per data line.

    Columns are the cleaned header names (``Filename`` to ``filename``, ``WC``
    to ``wc``, ``BigWords`` to ``big_words``) plus ``source_path``; a column
    one export lacks is NULL for its rows.  ``segment`` and ``wc`` become
    integers when all their values are whole, other numbers double; NaN never survives.  A field
    may hold commas and quotes, but no line break, so large files are split.
    """
    literal = [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths]  # names are no patterns
    headers = materialize(export_headers(spark, literal)) if paths else None
    found = [] if headers is None else headers.select(F.posexplode("names")).groupBy("col").agg(F.min("pos").alias("pos")).collect()
    if not found:
        raise ValueError("no score export with a header line was given")
    names = [r["col"] for r in sorted(found, key=lambda r: (r["pos"], r["col"]))]
    width = headers.agg(F.max(F.size("names"))).first()[0]
    raw = (
        spark.read.schema(", ".join(f"_c{i} string" for i in range(width)))
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(literal)
        .select(_source_path(), F.transform(F.array(*(F.col(f"_c{i}") for i in range(width))), _nulled).alias("_values"))
    )
    # Each file's places of the columns are looked up once, not for every line.
    wanted = F.array(*(F.lit(n) for n in names))
    places = headers.select("source_path", F.transform(wanted, lambda n: F.array_position("names", n).cast("int") - 1).alias("_places"))
    placed = raw.join(broadcast_if_small(materialize(places)), "source_path")
    rows = placed.select("source_path", *(F.get("_values", F.get("_places", F.lit(i))).alias(n) for i, n in enumerate(names)))
    return rows.select("source_path", *_typed(rows, names))


def chosen_export_rows(spark: SparkSession, folder: str, matches: DataFrame) -> DataFrame:
    """Score rows of the exports that ``matches`` chose from the listing of ``folder``; other files are not read."""
    chosen = [r.path for r in matches.where("path is not null").select("path").distinct().collect()]  # at most one per assignment
    if not chosen:
        raise ValueError("no score rows found for any assignment")
    rows = read_score_exports(spark, [f"{folder.rstrip('/')}/{path}" for path in chosen])
    # The catalogue's names are taken, too.
    rows = rows.drop(*(c for c in matches.columns if c != "path"), *DERIVED)
    return rows.withColumn("source_path", relative_to(F.col("source_path"), folder))

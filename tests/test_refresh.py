"""Newer exports: results that grow by runs, runs that stop half-way, and what an export changes."""

import datetime
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortlens.operators import scores as S
from cohortlens.plans import refresh

DAY = datetime.datetime(2024, 9, 1)


def tables(spark, exports):
    """Catalogue, listing and rows of made-up exports: {(order, day): {student: analytic}}."""
    catalogue = "course_code string, term string, assignment_order int, assignment_name string, short_name string, due_date string, file_pattern string, exam_mapping_note string"
    orders = sorted({order for order, _ in exports})
    assignments = spark.createDataFrame([("C", "T", i, f"A{i}", f"a{i}", None, f"A{i} ", None) for i in orders], catalogue)
    path = lambda order, day: f"exports/C_T/A{order} {day}.csv"
    files = spark.createDataFrame(
        [("C", "T", path(*key), DAY + datetime.timedelta(days=key[1])) for key in exports], "course_code string, term string, path string, modification_time timestamp"
    )
    rows = [(path(*key), f"{student}_{key[0]}.txt", 1, 10, value) for key, found in exports.items() for student, value in found.items()]
    segments = spark.createDataFrame(rows, "source_path string, filename string, segment int, wc long, analytic double")
    return assignments, files, segments.select("*", *(F.lit(None).cast("double").alias(m) for m in S.SCORE_METRICS if m != "analytic"))


def current(spark, state):
    return sorted((r.assignment_order, r.anon_student_id, r.analytic) for r in refresh.current_scores(spark, state).collect())


def test_runs_add_replace_and_keep_pseudonyms(spark, scratch):
    state = os.path.join(scratch, "state")
    assert current(spark, state) == []
    exports = {(1, 1): {"mia": 1.0, "zoe": 2.0}}
    assert refresh.refresh_scores(*tables(spark, exports), state) == 1
    exports[2, 2] = {"ann": 3.0, "zoe": 4.0, "Bob": 5.0}
    assert refresh.refresh_scores(*tables(spark, exports), state) == 1
    first = [(1, "Student 1", 1.0), (1, "Student 2", 2.0), (2, "Student 2", 4.0), (2, "Student 3", 5.0), (2, "Student 4", 3.0)]
    assert current(spark, state) == first
    assert refresh.refresh_scores(*tables(spark, exports), state) == 0
    assert current(spark, state) == first
    exports[1, 3] = {"mia": 9.0, "eve": 8.0}  # a newer export of the first assignment
    assert refresh.refresh_scores(*tables(spark, exports), state) == 1
    assert current(spark, state) == [(1, "Student 1", 9.0), (1, "Student 5", 8.0), *first[2:]]
    stored = spark.read.parquet(f"{state}/submissions")
    assert not {"filename", "original_student_id"} & set(stored.columns)


@pytest.mark.parametrize("table", ["students", "submissions", "exports"])
def test_a_stopped_run_is_made_good_by_the_next(spark, scratch, monkeypatch, table):
    state = os.path.join(scratch, "state")
    exports = {(1, 1): {"mia": 1.0}}
    refresh.refresh_scores(*tables(spark, exports), state)
    exports[2, 2] = {"ann": 3.0, "mia": 4.0}
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if path.endswith(table):
            raise KeyboardInterrupt
        write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", stop)
        refresh.refresh_scores(*tables(spark, exports), state)
    assert current(spark, state) == [(1, "Student 1", 1.0)]
    exports[2, 2] = {"abe": 2.0, "ann": 3.0, "mia": 4.0}
    assert refresh.refresh_scores(*tables(spark, exports), state) == 1
    assert current(spark, state) == [(1, "Student 1", 1.0), (2, "Student 1", 4.0), (2, "Student 2", 2.0), (2, "Student 3", 3.0)]


def test_newer_export_is_compared_with_the_one_before(spark):
    old = {"mia": 1.0, "zoe": 2.0, "ann": 5.0, "bob": None}
    new = {"mia": 1.0 + 1e-12, "zoe": 2.1, "eve": 3.0, "bob": None}
    both = lambda first, last: tables(spark, {(1, 0): {"mia": 99.0}, (1, 1): first, (1, 2): last, (2, 1): {"mia": 7.0}})
    compared = lambda first, last: {r.filename.split("_")[0]: (r.change, r.changed) for r in S.compare_exports(*both(first, last)).collect()}
    kept = {"mia": ("same", []), "zoe": ("rescored", ["analytic"]), "bob": ("same", [])}
    assert compared(old, new) == kept | {"ann": ("removed", None), "eve": ("added", None)}
    assert compared(new, old) == kept | {"ann": ("added", None), "eve": ("removed", None)}
    (pair,) = S.compare_exports(*both(old, new)).select("path", "previous_path").distinct().collect()
    assert tuple(pair) == ("exports/C_T/A1 2.csv", "exports/C_T/A1 1.csv")

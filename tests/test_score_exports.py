"""Reading score export CSV files: header layouts, null tokens, types and cleaned names."""

import os

import pytest

from cohortlens.plans.analysis import analyse_export_folder
from cohortlens.sources.scores import read_score_exports

# Made-up exports: two share a layout, one has reordered columns, no Segment
# column and an extra mixed-case column; values include every null token.
EXPORTS = {
    "unit_one.csv": "Filename,Segment,WC,Analytic,Tone\ns1_a.txt,1,100,10.5,NA\ns1_a.txt,2,50,.,3\n",
    "unit_one_late.csv": "Filename,Segment,WC,Analytic,Tone\ns3_a.txt,1,0,,NaN\n",
    "unit two + 50%.csv": 'Filename,WC,Tone,Analytic,BigWords\n"s2, b.txt",30,NaN,20,5.5\n',
}


def write(folder):
    paths = []
    for name, text in EXPORTS.items():
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths.append(path)
    return paths


def test_layouts_tokens_and_types(spark, scratch):
    df = read_score_exports(spark, write(scratch))
    types = dict(df.dtypes)
    assert types["segment"] == "bigint" and types["wc"] == "bigint"
    assert types["analytic"] == "double" and types["tone"] == "double" and types["big_words"] == "double"
    assert types["filename"] == "string"
    rows = {(r.filename, r.segment): r for r in df.collect()}
    assert len(rows) == 4
    a1 = rows[("s1_a.txt", 1)]
    assert (a1.wc, a1.analytic, a1.tone, a1.big_words) == (100, 10.5, None, None)
    assert rows[("s1_a.txt", 2)].analytic is None and rows[("s1_a.txt", 2)].tone == 3.0
    assert rows[("s3_a.txt", 1)].analytic is None and rows[("s3_a.txt", 1)].tone is None
    b = rows[("s2, b.txt", None)]
    assert (b.wc, b.analytic, b.tone, b.big_words) == (30, 20.0, None, 5.5)
    assert b.source_path.endswith("/unit two + 50%.csv")


def test_no_header_is_an_error(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    open(path, "w").close()
    with pytest.raises(ValueError):
        read_score_exports(spark, [path])


def test_folder_analysis(spark, scratch):
    """A made-up folder: a column that no other file has, an assignment without export, a folder of no cohort."""
    folder, out = os.path.join(scratch, "exports"), os.path.join(scratch, "out")
    texts = {
        "X 1_T1/First one.csv": "Filename,Segment,WC,Analytic,Allure2\nann_1.txt,1,100,10,1\nann_1.txt,2,300,30,NA\nbob_1.txt,1,50,5,7\n",
        "X 1_T1/Second.csv": "Filename,WC,Cognition,Group\nbob_2.txt,10,8,b\n",
        "other/Second.csv": "Filename,WC,Analytic\nzed_2.txt,10,8\n",
    }
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = [("X 1", "T1", i, name, name.lower(), None, name, None) for i, name in enumerate(("First", "Second", "Third"), 1)]
    assignments = spark.createDataFrame(
        rows, "course_code string, term string, assignment_order int, assignment_name string, short_name string, due_date string, file_pattern string, exam_mapping_note string"
    )
    got = {(r.assignment_name, r.anon_student_id, r.metric): r.value for r in analyse_export_folder(spark, folder, assignments, out).collect()}
    assert got == {
        ("First", "Student 1", "analytic"): 25.0, ("First", "Student 1", "allure2"): 1.0, ("First", "Student 1", "thinking"): 25.0,
        ("First", "Student 2", "analytic"): 5.0, ("First", "Student 2", "allure2"): 7.0, ("First", "Student 2", "thinking"): 5.0,
        ("Second", "Student 2", "cognition"): 8.0, ("Second", "Student 2", "thinking"): 8.0,
    }
    assert [r.assignment_name for r in spark.read.parquet(f"{out}/missing_assignments").collect()] == ["Third"]
    tables = sorted(t for t in os.listdir(out) if t[0] == "0")
    assert [t[:2] for t in tables] == [f"0{i}" for i in range(8)]
    for table in tables:
        stored = " ".join(str(r) for r in spark.read.parquet(f"{out}/{table}").collect())
        assert not any(word in stored for word in ("ann", "bob", "X 1_T1/", scratch))


def test_folder_without_scores_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "C_T"))
    with open(os.path.join(scratch, "C_T", "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("nothing here")
    schema = "course_code string, term string, assignment_order int, assignment_name string, short_name string, due_date string, file_pattern string, exam_mapping_note string"
    assignments = spark.createDataFrame([("C", "T", 1, "A", "a", None, "A", None)], schema)
    with pytest.raises(ValueError):
        analyse_export_folder(spark, scratch, assignments, os.path.join(scratch, "out"))


def test_lines_do_not_search_for_their_columns(spark, scratch):
    df = read_score_exports(spark, write(scratch))
    assert "array_position" not in df._jdf.queryExecution().optimizedPlan().toString()

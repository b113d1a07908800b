import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.text import normalize_text, split_lines
from cohortlens.operators import segment as G
from cohortlens.plans import splitting
from cohortlens.sources.texts import scan_text_corpus



def corpus(spark, texts):
    rows = [(f"texts/c/doc{i}.txt", f"doc{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, student_file string, text string")


def markers(spark, lines, mode="compat"):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    out = df.select("i", G.marker(F.col("line"), mode).alias("m")).orderBy("i").collect()
    return [None if r.m is None else (r.m.number, r.m.rest.strip()) for r in out]


MARKER_CASES = [
    ("Question 1: Text", (1, "Text")),
    ("q2. Text", (2, "Text")),
    ("Q3", (3, "")),
    ("4) Text", (4, "Text")),
    ("5 - Text", (5, "Text")),
    ("6a. Text", (6, "Text")),
    ("Q1. a) Text", (1, "a) Text")),
    ("01. Text", (1, "Text")),
    ("Question 1 The cat", (1, "he cat")),
    ("2.5 million", (2, "5 million")),
    ("Q100", (10, "0")),
    ("6(a) Text", None),
    ("6a) Text", None),
    ("1 Text", None),
    ("100. Text", None),
    ("(1) Text", None),
    ("a) Text", None),
    ("Question One", None),
    ("   Q 1 :  spaced", (1, "spaced")),
    ("", None),
]


def test_marker_cases_compat(spark):
    got = markers(spark, [c for c, _ in MARKER_CASES])
    assert got == [want for _, want in MARKER_CASES]


def test_marker_cases_documented(spark):
    got = markers(spark, ["6(a) Text", "6a) Text", "Question 1 The cat", "q2. Text", "1 Text"], "documented")
    assert got == [(6, "Text"), (6, "Text"), (1, "The cat"), (2, "Text"), None]


BOUNDARY_CASES = [
    ("Name\n1. a\n--- Page 2 ---\nb\n2. c", {1: "a\nb", 2: "c"}, {1: "a\nb", 2: "c"}),
    ("1. a\n3. b\n4. c", {1: "a\n3. b\n4. c"}, {1: "a", 3: "b", 4: "c"}),
    ("1. a\n2. b\n1. x\n2. y\n3. z", {1: "a", 2: "b\n1. x\n2. y", 3: "z"}, {1: "a", 2: "b\n1. x\n2. y", 3: "z"}),
    ("1a. a\n1b. b\n8. c", {1: "a\n1b. b\n8. c"}, {1: "a\n1b. b\n8. c"}),
    ("Q1\nQ2\nx", {1: "", 2: "x"}, {1: "", 2: "x"}),
    ("2. a\n3. b", {}, {}),
    # made up for the test: CRLF line ends, a BOM, zero-width and no-break spaces, indented inner lines
    ("﻿Cover\r\nQ1. first\r\n\r\n   indented​\r--- page 3 ---\rQ2) second  \n", {1: "first\n\n   indented", 2: "second"},
     {1: "first\n\n   indented", 2: "second"}),
]


@pytest.mark.parametrize("skips", [False, True])
def test_boundary_cases(spark, skips):
    texts = [t for t, _, _ in BOUNDARY_CASES]
    df = corpus(spark, texts).withColumn("text", normalize_text(F.col("text")))
    docs = G.split_documents(df, allow_skips=skips)
    rows = G.explode_answers(docs, ["path"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.path, {})[r.question_no] = r.answer
    for i, (_, strict, allow) in enumerate(BOUNDARY_CASES):
        want = allow if skips else strict
        assert got.get(f"texts/c/doc{i}.txt", {}) == want, i


def test_no_answers_still_listed(spark):
    df = corpus(spark, ["2. a\n3. b", "1. only"])
    found = G.questions_found(G.split_documents(df)).orderBy("path").collect()
    assert [r.found for r in found] == ["none", "Q1"]
    assert found[0].missing == [1, 2, 3, 4, 5, 6, 7]
    assert found[1].missing == [2, 3, 4, 5, 6, 7]


def test_invalid_utf8_replaced_like_python(spark):
    # Made-up byte strings with truncated, overlong, surrogate and stray bytes.
    samples = [b"a\xe2\x82b\xffc", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc0\xafz", b"ok\xe2\x82\xac", b"\x80\x80", b""]
    df = spark.createDataFrame([(f"texts/c/{i}.txt", bytearray(b)) for i, b in enumerate(samples)], "path string, content binary")
    got = {r.path: r.text for r in scan_text_corpus(df).collect()}
    assert got == {f"texts/c/{i}.txt": b.decode("utf-8", "replace") for i, b in enumerate(samples)}


def test_strict_and_skip_boundaries_agree_until_first_jump(spark, sf001):
    strict = splitting.split_strict(spark, sf001).collect()
    skips = splitting.split_allow_skips(spark, sf001).collect()
    by_doc = {}
    for r in skips:
        by_doc.setdefault(r.path, []).append((r.line_no, r.question_no))
    for path in by_doc:
        by_doc[path].sort()
    strict_doc = {}
    for r in strict:
        strict_doc.setdefault(r.path, []).append((r.line_no, r.question_no))
    for path, bounds in strict_doc.items():
        bounds.sort()
        assert [q for _, q in bounds] == list(range(1, len(bounds) + 1))
        loose = by_doc[path]
        # Both rules agree until skip mode first takes a number above the next
        # one; from there strict mode waits for the exact next number, which
        # can only come later in the text.
        i = 0
        while i < len(bounds) and i < len(loose) and loose[i] == bounds[i]:
            i += 1
        if i < len(bounds):
            assert i < len(loose)
            assert loose[i][1] > bounds[i][1] and loose[i][0] < bounds[i][0]
        qs = [q for _, q in loose]
        assert qs == sorted(set(qs))


def test_sort_questions_positions(spark, sf001):
    rows = splitting.sort_questions(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.student_file.encode(), r.path.encode(), r.sort_key) for r in rows]
    assert keys == sorted(keys)


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab 1.\r\n\t ﻿​⁠●Q")), max_size=40))
def test_normalize_properties(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once, twice = df.select(
        normalize_text(F.col("t")).alias("a"), normalize_text(normalize_text(F.col("t"))).alias("b")
    ).first()
    assert once == twice
    assert "\r" not in once and not any(c in once for c in "﻿​‌‍⁠")


def test_split_lines_like_splitlines(spark):
    samples = ["", "a", "a\n", "a\n\n", "\n", "a\x0bb\x0cc\x1cd\x85e f", "x\n\ny"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.l for r in df.select(split_lines(F.col("t")).alias("l")).collect()]
    assert got == [s.splitlines() for s in samples]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_tables_agree(spark, data_root, folder):
    """Boundaries are markers, markers begin kept lines, and question numbers follow the mode's rule."""
    base = os.path.join(data_root, folder)
    lines = {(r.path, r.line_no): r.line for r in splitting.text_lines(spark, base).collect()}
    marks = {(r.path, r.line_no): (r.number, r.rest) for r in splitting.detect_markers(spark, base).collect()}
    assert marks and all(lines[at].endswith(rest) and str(number) in lines[at] for at, (number, rest) in marks.items())
    for skips, job in ((False, splitting.split_strict), (True, splitting.split_allow_skips)):
        found = {}
        for r in job(spark, base).orderBy("path", "line_no").collect():
            assert marks[r.path, r.line_no][0] == r.question_no
            found.setdefault(r.path, []).append(r.question_no)
        for numbers in found.values():
            assert numbers[0] == 1 and numbers[-1] <= 7
            steps = {b - a for a, b in zip(numbers, numbers[1:])}
            assert min(steps, default=1) >= 1 if skips else steps <= {1}


def test_read_text_folder_relative_paths(spark, scratch):
    from cohortlens.sources.texts import read_text_folder

    root = os.path.join(scratch, "st.o+re (1)")
    files = {
        "texts/c1/a.txt": b"Q1. one\n",
        "texts/c1/b.TXT": b"\xef\xbb\xbfQ1) bom",
        "texts/c1/sub/late.txt": b"Q1. in a sub-folder",
        "texts/c.2+x/d.txt": b"1. d",
        "texts/c1/notes.md": b"not a text answer",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    listed = read_text_folder(spark, root)
    assert sorted(r.path for r in listed.collect()) == sorted(files)
    corpus = {r.path: (r.student_file, r.text) for r in scan_text_corpus(listed).collect()}
    assert corpus == {
        "texts/c1/a.txt": ("a", "Q1. one\n"),
        "texts/c1/b.TXT": ("b", "﻿Q1) bom"),
        "texts/c.2+x/d.txt": ("d", "1. d"),
    }


def test_reports_agree_with_answers(spark, sf001):
    import json

    answers = {}
    for r in splitting.answers(spark, sf001).collect():
        answers.setdefault(r.path, {})[f"Q{r.question_no}"] = r.answer
    found = splitting.questions_found(spark, sf001).collect()
    assert {r.path for r in found} >= answers.keys()
    for r in found:
        labels = sorted(answers.get(r.path, {}))
        assert (r.found, r.n_found) == (", ".join(labels) or "none", len(labels))
        assert r.missing == [q for q in range(1, 8) if f"Q{q}" not in labels]
    for r in splitting.write_answers_json(spark, sf001).collect():
        assert list(json.loads(r.answers_json).items()) == sorted(answers.get(r.path, {}).items())


def made_exam(rnd, numbers):
    """A made-up exam written from known answers, with what may stand between and inside them."""
    styles = ["Question {}: ", "Q{}. ", "{}) ", "{} - ", "{}a. ", "0{}. ", "question {} : ", " Q {} : "]
    text, answers = ["Name and cover page", "2 pages, see below"], {}
    for q in numbers:
        body = []
        for _ in range(rnd.randint(0, 5)):
            body.append(rnd.choice(["plain words", "  indented", "1. an item of a list", "1 Text", "(1) x", "", "9) nine", "Q", "● bullet"]))
        first = rnd.choice(["", "begins at once"])
        answers[q] = "\n".join([first, *body]).strip()
        lines = [rnd.choice(styles).format(q) + first]
        for line in body:
            lines += [rnd.choice(["--- Page 2 ---", "  ---page 10---"])] * (rnd.random() < 0.2) + [line]
        text += lines
    text = rnd.choice(["\n", "\r\n", "\r"]).join(text)
    return "".join(c + rnd.choice(["\ufeff", "\u200b"]) * (rnd.random() < 0.02) for c in text), answers


def test_answers_of_composed_exams_are_recovered(spark):
    import random

    rnd = random.Random(2024)
    for skips in (False, True):
        exams = []
        for _ in range(200):
            later = range(2, rnd.randint(2, 8))
            exams.append(made_exam(rnd, [1, *(q for q in later if not skips or rnd.random() < 0.7)]))
        df = corpus(spark, [text for text, _ in exams]).withColumn("text", normalize_text(F.col("text")))
        rows = G.explode_answers(G.split_documents(df, allow_skips=skips), ["path"]).collect()
        got = {(r.path, r.question_no): r.answer for r in rows}
        assert got == {(f"texts/c/doc{i}.txt", q): a for i, (_, answers) in enumerate(exams) for q, a in answers.items()}


STOPS = [
    ("Q1: a\nQ2: b\n3(a) c\n 4. d\n5 - e", (2, "rejected_marker", 2, "3(a) c")),
    ("Q1: a\nQ3: b\nQ4: c\n  02 tail", (1, "rejected_marker", 3, "  02 tail")),
    ("Q1: a\n2\nQ9: b\nQ5: c\nQ4: d", (1, "rejected_marker", 1, "2")),
    ("Q1: a\n25 apples\nQ9: b\nQ5: c\nQ4: d", (1, "skipped_number", 3, "Q5: c")),
    ("2 old\nQ1: a\n--- Page 2 ---\nno more", (1, "text_ends", None, None)),
    ("1 first\nplain", (0, "rejected_marker", 0, "1 first")),
    ("", (0, "text_ends", None, None)),
    ("\n".join(f"Q{i}: x" for i in range(1, 8)) + "\n8 more", None),
]


def test_stops_are_explained(spark):
    got = {r.student_file: tuple(r)[2:] for r in G.explain_stops(corpus(spark, [t for t, _ in STOPS])).collect()}
    assert got == {f"doc{i}": want for i, (_, want) in enumerate(STOPS) if want}


def test_explained_stops_agree_with_the_boundaries(spark, sf001):
    ended = {r.path: r.n for r in splitting.split_strict(spark, sf001).groupBy("path").agg(F.max("question_no").alias("n")).collect()}
    texts = {r.path for r in splitting.scan_text_corpus(spark, sf001).select("path").collect()}
    got = {r.path: r for r in splitting.explain_missing_questions(spark, sf001).collect()}
    assert {p: r.last_question for p, r in got.items()} == {p: ended.get(p, 0) for p in texts if ended.get(p, 0) < 7}
    lines = {(r.path, r.line_no): r.line for r in splitting.text_lines(spark, sf001).collect()}
    assert all(r.line == lines[r.path, r.line_no] for r in got.values() if r.line_no is not None)
    assert len({r.reason for r in got.values()}) == 3

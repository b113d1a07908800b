import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.line_dedup import _are_close, _shared_keys, remove_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line))
        line[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "é", "b"])
    return "".join(line)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_banded_distance(max_edits):
    rng = random.Random(max_edits)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(120)]
    lines = [np.frombuffer(w.encode(), np.uint8) for w in words]
    a, b = np.divmod(np.arange(120 * 120), 120)
    assert _are_close(lines, a, b, max_edits).tolist() == [distance(words[i], words[j]) <= max_edits for i, j in zip(a, b)]


def brute_force(rows, max_edits, min_bytes):
    every = sorted((doc, n, line.encode()) for doc, text in rows if text for n, line in enumerate(text.split("\n")))
    lines, gone = [x for x in every if len(x[2]) >= min_bytes], set()
    for i, (doc, n, line) in enumerate(lines):
        if any(abs(len(line) - len(o)) <= max_edits and distance(line, o) <= max_edits for _, _, o in lines[:i]):
            gone.add((doc, n))
    return {d: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in rows}


def test_equals_brute_force(spark):
    rng = random.Random(9)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(10, 40))) for _ in range(25)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, base[0]), (4, base[0] + "\n" + base[0])]
    for i in range(5, 60):
        rows.append((i, "\n".join(edited(rng, rng.choice(base), rng.randint(0, 4)) for _ in range(rng.randint(1, 5)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs, max_edits=2, min_bytes=12).collect()}
    assert got == brute_force(rows, 2, 12)


def test_headers_and_footers_of_many_documents_go(spark):
    footer, few = "All rights reserved.", "Only two have this line."
    texts = [f"text {i}\n\n{footer}\n " for i in range(5)] + [f"{footer}\n{footer}\nlast {footer}", f"in\n{footer}\nbetween", f"{few}\na", f"{few}\nb", "版权所有。\nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs, min_documents=6).collect()}
    want = {i: (t, 0) for i, t in enumerate(texts)} | {i: (f"text {i}\n\n ", 1) for i in range(1, 5)}
    assert got == want | {5: (f"{footer}\nlast {footer}", 1)}
    assert all(r.removed_lines == 0 for r in remove_repeated_lines(docs, min_documents=7).collect())


def test_code_keeps_its_short_lines(spark):
    python = "from typing import Any\n\ndef f{0}(x):\n    if x:\n        return 1\n    else:\n        return 0"
    c = "#include <stdio.h>\nint f{0}(void) {{\n    for (;;) {{\n        break;\n    }}\n    return 1;\n}}"
    texts = [code.format(i) for i in range(40) for code in (python, c)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_long_text_of_repeated_lines(spark):
    line = "GET /index.html 200, again and again and again"
    docs = spark.createDataFrame([(1, line), (2, "\n".join(["start", *[line] * 200_000, "end"]))], "doc_id long, text string")
    started = time.monotonic()
    assert {tuple(r) for r in remove_repeated_lines(docs).collect()} == {(1, line, 0), (2, "start\nend", 200_000)}
    assert time.monotonic() - started < 60


def test_odd_rows_and_clashing_columns(spark):
    line = "the same long line in every document, more or less"
    rows = [(1, line, 5, "k"), (1, line, 5, "k"), (None, line, 6, None), (2, line + "\nshort\nshort", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long, removed_lines string")
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines_"]
    assert sorted(map(str, got.collect())) == sorted(
        map(str, spark.createDataFrame([(1, line, 5, "k", 0)] * 2 + [(None, "", 6, None, 1), (2, "short\nshort", None, "z", 1)], got.schema).collect())
    )
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_shared_keys_over_batches_and_partitions():
    rng = random.Random(3)
    rows = sorted({(rng.randint(0, 60), rng.random() < 0.7, rng.randint(0, 9)) for _ in range(200)} | {(30, True, n) for n in range(90)})
    by_key = {}
    for key, probe, line in rows:
        by_key.setdefault(key, {})[(probe, line)] = None
    wanted = {(key, line) for key, lines in by_key.items() if len(lines) > 1 and not min(lines)[0] for _, line in lines}
    rows = [row for row in rows for _ in range(2)]
    cuts = [0, 75, 180, 181, len(rows)]
    got = []
    for start, end in zip(cuts, cuts[1:]):
        part = [pa.RecordBatch.from_pylist([dict(zip(("key", "probe", "line_id"), r)) for r in rows[i : min(i + 7, end)]]) for i in range(start, end, 7)]
        got += [(r["key"], r["line_id"]) for batch in _shared_keys(part) for r in batch.to_pylist()]
    edges = {rows[i][0] for cut in cuts[1:-1] for i in (cut - 1, cut)} | {rows[0][0], rows[-1][0]}
    assert wanted <= set(got)
    assert {key for key, _ in set(got) - wanted} <= edges


def test_a_filter_on_the_new_texts_does_not_cut_them_twice(spark):
    docs = spark.createDataFrame([(1, "a line " * 9 + "\nanother"), (2, "a line " * 9 + "\nmore")], "doc_id long, text string")
    left = remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {1: "a line " * 9 + "\nanother", 2: "more"}

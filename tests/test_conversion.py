"""Conversion statuses, corpus choice, restartable conversion and the text stream.

Every document here is made up for the test: tiny DOCX archives and
stand-ins for PDFs, plus deliberately corrupt and empty files.
"""

import datetime
import io
import os
import sys
import zipfile

import pytest
from cohortlens.plans import conversion
from cohortlens.plans.exam_batch import trace_uploads

T0 = datetime.datetime(2024, 1, 1)


def docx(*paragraphs):
    body = "".join(f"<w:p><w:r><w:t xml:space=\"preserve\">{p}</w:t></w:r></w:p>" for p in paragraphs)
    xml = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
        f"<w:body>{body}<w:sectPr/></w:body></w:document>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def pdf(pages):
    return ("%PDF" + "\f".join(pages) + "%%EOF").encode()


def pdf_reader():
    """Stands in for a PDF reader: gives the pages of the files that ``pdf`` makes."""

    def pages(data):
        text = data.decode()
        if not text.endswith("%%EOF"):
            raise ValueError("truncated file")
        return text[4:-5].split("\f")

    return pages


FILES = {
    "submissions/c1/s1_exam.docx": docx("x" * 19),
    "submissions/c1/s2_exam.docx": docx("Answer one is here.", "1"),
    "submissions/c1/blank1.pdf": pdf([""]),
    "submissions/c1/blank2.pdf": pdf(["", ""]),
    "submissions/c1/blank3.pdf": pdf(["", "", ""]),
    "submissions/c1/text.pdf": pdf(["Question 1: the answer to the first question"]),
    "submissions/c1/bad.docx": b"PK\x03\x04 not really a zip",
    "submissions/c1/empty.pdf": b"",
    "submissions/c1/cut.pdf": pdf(["some text that is long enough"])[:-40],
    "submissions/c1/a.pdf": pdf(["from the pdf version of a"]),
    "submissions/c1/a.docx": docx("from the docx version of a"),
    "submissions/c1/b.pdf": pdf(["from the pdf version of b"]),
    "submissions/c1/b.docx": b"corrupt docx",
    "submissions/c1/UPPER.DOCX": docx("Upper-case extension text"),
    "submissions/c1/sub/nested.docx": docx("in a sub-folder"),
    "submissions/c1/notes.txt": b"plain text is not a document",
}


def uploads(spark, files=FILES, when=T0):
    rows = [(p, when, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_every_upload_has_an_outcome(spark, scratch):
    all_seven = docx(*(f"Question {i}: answer number {i}" for i in range(1, 8)))
    files = FILES | {
        "submissions/c1/whole.docx": all_seven,
        "submissions/c1/_whole.docx": all_seven,
        "submissions/c1/.hidden": b"",
        "submissions/c1/none": b"",
        "submissions/c1/dot.": b"",
        "submissions/top.docx": all_seven,
    }
    traced = trace_uploads(uploads(spark, files), os.path.join(scratch, "batch"), pdf_reader())
    got = {r.path.removeprefix("submissions/c1/"): r for r in traced.collect()}
    outcomes = {name: r.outcome for name, r in got.items()}
    assert len(got) == len(files)
    assert outcomes["sub/nested.docx"] == outcomes["submissions/top.docx"] == "subfolder"
    assert outcomes["notes.txt"] == outcomes["none"] == outcomes["dot."] == outcomes[".hidden"] == "other_format"
    assert (got["notes.txt"].format, got["none"].format, got["dot."].format, got[".hidden"].format) == ("txt", None, None, "hidden")
    assert outcomes["bad.docx"] == outcomes["empty.pdf"] == outcomes["b.docx"] == "failed"
    assert outcomes["a.pdf"] == "superseded" and outcomes["b.pdf"] == outcomes["a.docx"] == "no_answers"
    assert got["text.pdf"].outcome == "incomplete" and got["text.pdf"].missing == [2, 3, 4, 5, 6, 7]
    assert outcomes["whole.docx"] == outcomes["_whole.docx"] == "complete" and got["whole.docx"].missing == []
    assert all(r.missing is None for r in got.values() if r.outcome in ("subfolder", "other_format", "failed", "superseded"))
    assert all((r.status is None) == (r.outcome in ("subfolder", "other_format")) for r in got.values())
    problems = spark.read.parquet(os.path.join(scratch, "batch", "problems")).collect()
    assert {r.path for r in problems} == {r.path for r in got.values() if r.status in ("warned", "failed")}
    assert all(r.message for r in problems)


def test_incremental_conversion_without_uploads(spark, scratch):
    state = os.path.join(scratch, "state")
    assert conversion.incremental_convert(spark, uploads(spark).limit(0), state).collect() == []
    assert conversion.incremental_convert(spark, uploads(spark).limit(0), state).collect() == []
    assert conversion.incremental_convert(spark, uploads(spark), state).count() == 14

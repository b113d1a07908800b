"""Splitting texts into numbered answers.

A document stays one row from reading to answers: its lines become an array,
each line is classified by a regular expression, a higher-order ``aggregate``
folds over the marker candidates to choose answer boundaries, and ``slice``
plus ``array_join`` build the answer texts.  No shuffle and no Python: every
step is a JVM expression on the document's own row, so the work spreads over
as many tasks as there are input partitions.

Two boundary rules exist.  In strict mode only the exact next number opens a
new answer, which protects answers that contain numbered lists; with skips
allowed any larger number does.  Both open only at ``first`` and ignore
numbers above ``last``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import (
    QUESTION_START,
    WS,
    is_page_marker,
    let,
    lstrip_len,
    split_lines,
    strip_ws,
)

# Marker rule that accepts a subpart's closing parenthesis as punctuation
# ('6(a) text', '6a) text') and takes a bare letter as a subpart only when it
# touches the digits and no letter follows ('Question 1 The cat' keeps 'The').
QUESTION_START_DOCUMENTED = (
    rf"(?U)(?i)^(question|q)?{WS}*([0-9]{{1,2}})"
    rf"({WS}*\([a-z]\)|[a-z](?!\p{{L}})\)?)?{WS}*([.):\-])?{WS}*"
)

MARKER_MODES = ("compat", "documented")

LINE_TYPE = "struct<line_no:int,line:string,keep:boolean>"
CANDIDATES_TYPE = "array<struct<line_no:int,number:int,rest:string>>"


def inline_rows(df: DataFrame, keep: list, structs: Column, present: str) -> DataFrame:
    """One row per element of an array of structs, ``keep`` columns first.

    Uses the outer generator and drops the NULL row it gives for an empty
    array: with the plain generator the optimizer adds a pushed-down
    ``size(array) > 0`` filter, which would compute the whole array twice.
    """
    return df.select(*keep, F.inline_outer(structs)).where(F.col(present).isNotNull())


def lines_array(text: Column) -> Column:
    """Lines of a normalised text as ``array<struct<line_no, line, keep>>``.

    ``line_no`` is the 0-based position among all lines and ``keep`` is false
    for page-marker lines.
    """
    return F.transform(
        split_lines(text),
        lambda line, i: F.struct(
            i.cast("int").alias("line_no"),
            line.alias("line"),
            (~is_page_marker(line)).alias("keep"),
        ),
    )


def marker(line: Column, markers: str = "compat") -> Column:
    """Question marker at the start of a line as ``struct<number, rest>``, or NULL.

    The first greedy match of the marker pattern stands; a line is a candidate
    only if the word prefix or the punctuation matched (or, in ``documented``
    mode, a parenthesised subpart).  ``rest`` is the original line after the
    match.
    """
    if markers not in MARKER_MODES:
        raise ValueError(f"markers must be one of {MARKER_MODES}")
    pattern = QUESTION_START if markers == "compat" else QUESTION_START_DOCUMENTED

    def classify(clean: Column) -> Column:
        whole = F.regexp_extract(clean, pattern, 0)
        number = F.regexp_extract(clean, pattern, 2)
        accepted = (F.regexp_extract(clean, pattern, 1) != "") | (F.regexp_extract(clean, pattern, 4) != "")
        if markers == "documented":
            accepted = accepted | F.regexp_extract(clean, pattern, 3).endswith(")")
        start = lstrip_len(line) + F.length(whole) + 1
        found = F.struct(
            number.cast("int").alias("number"),
            line.substr(start, F.lit(1 << 30)).alias("rest"),
        )
        return F.when((number != "") & accepted, found)

    # Most lines cannot start a marker; the cheap test skips the regex work.
    maybe = line.rlike(rf"(?U)(?i)^{WS}*(q|[0-9])")
    return F.when(maybe, let(strip_ws(line), classify))


def candidates(lines: Column, markers: str = "compat") -> Column:
    """Marker candidates of kept lines: ``array<struct<line_no, number, rest>>``."""
    tagged = F.transform(
        lines,
        lambda x: F.struct(
            x.line_no.alias("line_no"),
            F.when(x.keep, marker(x.line, markers)).alias("m"),
        ),
    )
    return F.transform(
        F.filter(tagged, lambda x: x.m.isNotNull()),
        lambda x: F.struct(
            x.line_no.alias("line_no"),
            x.m.number.alias("number"),
            x.m.rest.alias("rest"),
        ),
    )


def boundaries(cands: Column, first: int = 1, last: int | None = 7, allow_skips: bool = False) -> Column:
    """Fold over candidates in line order and keep the accepted boundaries.

    Before any boundary only ``first`` opens; afterwards strict mode accepts the
    last accepted number plus one, skip mode any larger number.  Numbers above
    ``last`` are ordinary text.  The accumulator carries only the boundary
    structs (at most ``last - first + 1``), never text.
    """
    top = 99 if last is None else int(last)
    empty = F.array().cast(CANDIDATES_TYPE)
    init = F.struct(F.lit(None).cast("int").alias("cur"), empty.alias("b"))

    def step(acc: Column, c: Column) -> Column:
        if allow_skips:
            follows = c.number > acc.cur
        else:
            follows = c.number == acc.cur + 1
        accept = (c.number <= F.lit(top)) & F.when(
            acc.cur.isNull(), c.number == F.lit(int(first))
        ).otherwise(follows)
        return F.when(
            accept,
            F.struct(c.number.alias("cur"), F.concat(acc.b, F.array(c)).alias("b")),
        ).otherwise(acc)

    return F.aggregate(cands, init, step, lambda acc: acc.b)


def answers(lines: Column, bounds: Column) -> Column:
    """Answer per boundary: ``array<struct<question, question_no, line_no, answer>>``.

    The answer is the stripped rest of the marker line, then every kept line up
    to the next boundary (or the end), joined by newline and stripped.
    """
    n_lines = F.size(lines)
    no_text = F.array().cast("array<string>")

    def one(b: Column, i: Column) -> Column:
        nxt = F.coalesce(F.try_element_at(bounds, i + 2).line_no, n_lines)
        body = F.transform(
            F.filter(F.slice(lines, b.line_no + 2, nxt - b.line_no - 1), lambda x: x.keep),
            lambda x: x.line,
        )
        rest = strip_ws(b.rest)
        head = F.when(rest != "", F.array(rest)).otherwise(no_text)
        return F.struct(
            F.concat(F.lit("Q"), b.number.cast("string")).alias("question"),
            b.number.alias("question_no"),
            b.line_no.alias("line_no"),
            strip_ws(F.array_join(F.concat(head, body), "\n")).alias("answer"),
        )

    return F.transform(bounds, one)


def split_documents(
    corpus: DataFrame,
    text_col: str = "text",
    first: int = 1,
    last: int | None = 7,
    allow_skips: bool = False,
    markers: str = "compat",
) -> DataFrame:
    """Add ``answers`` (array of answer structs) to each document row.

    ``text_col`` must already be normalised.  Narrow: no shuffle.
    """
    lines = lines_array(F.col(text_col))
    return (
        corpus.withColumn("_lines", lines)
        .withColumn(
            "_bounds",
            boundaries(candidates(F.col("_lines"), markers), first, last, allow_skips),
        )
        .withColumn("answers", answers(F.col("_lines"), F.col("_bounds")))
        .drop("_lines", "_bounds")
    )


def explode_answers(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per answer: ``keep`` columns, question, question_no, answer."""
    return inline_rows(docs, keep, F.col("answers"), "question_no").drop("line_no")


def text_lines(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Table form of the kept lines: path, line_no, line."""
    return inline_rows(corpus, ["path"], lines_array(F.col(text_col)), "line_no").where("keep").drop("keep")


def detect_markers(corpus: DataFrame, text_col: str = "text", markers: str = "compat") -> DataFrame:
    """Table form of the marker candidates: path, line_no, number, rest."""
    return inline_rows(corpus, ["path"], candidates(lines_array(F.col(text_col)), markers), "line_no")


def split_boundaries(
    corpus: DataFrame,
    text_col: str = "text",
    first: int = 1,
    last: int | None = 7,
    allow_skips: bool = False,
    markers: str = "compat",
) -> DataFrame:
    """Table form of the accepted boundaries: path, line_no, question_no."""
    bounds = boundaries(candidates(lines_array(F.col(text_col)), markers), first, last, allow_skips)
    return inline_rows(corpus, ["path"], bounds, "line_no").select(
        "path", "line_no", F.col("number").alias("question_no")
    )


def questions_found(docs: DataFrame, first: int = 1, last: int = 7) -> DataFrame:
    """Per document: labels found (or 'none'), their count, and missing numbers."""
    labels = F.transform("answers", lambda a: a.question)
    numbers = F.transform("answers", lambda a: a.question_no)
    return docs.select(
        "path",
        "student_file",
        F.when(F.size(labels) > 0, F.array_join(labels, ", ")).otherwise(F.lit("none")).alias("found"),
        F.size(labels).cast("int").alias("n_found"),
        F.array_except(F.sequence(F.lit(first), F.lit(last)), numbers).alias("missing"),
    )


def explain_stops(corpus: DataFrame, text_col: str = "text", first: int = 1, last: int = 7) -> DataFrame:
    """For each document whose answers end before question ``last``, the line that probably explains it.

    Output: path, student_file, last_question (0 if none), reason, line_no and
    line.  Only lines after the last answer's marker are searched.  Reasons, the
    first that holds: 'rejected_marker', a line starts with the expected number
    but not as a marker does; 'skipped_number', a marker has a later number;
    'text_ends', neither, which has no line.
    """
    expected, nothing = F.col("_last") + 1, F.lit(None).cast("struct<line_no:int,line:string>")
    rest = F.filter("_lines", lambda x: x.keep & (x.line_no > F.col("_from")))
    # The number at the start, perhaps after a zero; '' if none or a longer number stands there.
    opening = lambda line: F.regexp_extract(line, rf"(?U)^{WS}*0?([0-9])(?![0-9])", 1)
    plain = lambda x: F.struct(x.line_no.alias("line_no"), x.line.alias("line"))
    rejected = F.filter(rest, lambda x: (opening(x.line) == expected.cast("string")) & marker(x.line).isNull())
    later = F.filter("_candidates", lambda c: (c.line_no > F.col("_from")) & (c.number > expected) & (c.number <= last))
    skipped = let(F.try_element_at(later, F.lit(1)), lambda c: F.when(c.isNotNull(), plain(F.element_at("_lines", c.line_no + 1))))

    def explained(bad: Column) -> Column:
        reason = lambda name, at: F.struct(F.lit(name).alias("reason"), at.line_no.alias("line_no"), at.line.alias("line"))
        return F.when(bad.isNotNull(), reason("rejected_marker", bad)).otherwise(
            let(skipped, lambda c: F.when(c.isNotNull(), reason("skipped_number", c)).otherwise(reason("text_ends", nothing)))
        )

    docs = (
        corpus.withColumn("_lines", lines_array(F.col(text_col)))
        .withColumn("_candidates", candidates(F.col("_lines")))
        .withColumn("_end", F.try_element_at(boundaries(F.col("_candidates"), first, last), F.lit(-1)))
        .withColumn("_last", F.coalesce("_end.number", F.lit(first - 1)))
        .withColumn("_from", F.coalesce("_end.line_no", F.lit(-1)))
    )
    found = let(F.try_element_at(rejected, F.lit(1)), explained)
    unfinished = F.when(F.col("_last") < last, F.array(found))
    return inline_rows(docs, ["path", "student_file", F.col("_last").cast("int").alias("last_question")], unfinished, "reason")


def question_sort_key(question: Column) -> Column:
    """First run of ASCII digits in a label as an integer; 9999 when there is none."""
    digits = F.regexp_substr(question, F.lit("[0-9]+"))
    return F.coalesce(digits.try_cast("int"), F.lit(9999))

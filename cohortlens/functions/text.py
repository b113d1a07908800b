"""Column functions for document text.

All of these are built-in Spark expressions, so they stay in the JVM and run
inside whole-stage code generation (or as interpreted higher-order functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode white space plus the
# four information separators U+001C..U+001F, which Java's \s leaves out.
WS = r"[\s\x{1C}-\x{1F}]"

# Line boundaries of str.splitlines() once CR has been normalised away:
# LF, VT, FF, U+001C..U+001E, U+0085, U+2028, U+2029 (CR kept for safety).
LINE_BREAK = r"[\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]"

# A whole line that is a page marker such as "--- Page 3 ---", any case.
PAGE_MARKER = rf"(?U)(?i)^{WS}*---{WS}*page{WS}+\p{{Nd}}+{WS}*---{WS}*\z"

# Start of a question marker on a stripped line: optional "question" or "q",
# one or two ASCII digits, an optional subpart letter with optional
# parentheses, optional punctuation among . ) : - and trailing white space.
# Group 1 is the word prefix, group 2 the number, group 4 the punctuation.
QUESTION_START = (
    rf"(?U)(?i)^(question|q)?{WS}*([0-9]{{1,2}}){WS}*(\(?[a-z]\)?)?{WS}*([.):\-])?{WS}*"
)

# Characters removed by normalisation: BOM, zero-width space, zero-width
# non-joiner, zero-width joiner and word joiner.
INVISIBLE = "\ufeff\u200b\u200c\u200d\u2060"


def normalize_text(text: Column) -> Column:
    """Remove invisible characters and unify spaces and line breaks.

    In order: delete U+FEFF, U+200B, U+200C, U+200D, U+2060; no-break space to
    space; a bullet followed by a tab to bullet and space; CRLF, then CR, to LF.
    """
    out = F.translate(text, INVISIBLE, "")
    out = F.replace(out, F.lit("\u00a0"), F.lit(" "))
    out = F.replace(out, F.lit("●\t"), F.lit("● "))
    out = F.replace(out, F.lit("\r\n"), F.lit("\n"))
    return F.replace(out, F.lit("\r"), F.lit("\n"))


def strip_ws(text: Column) -> Column:
    """Strip leading and trailing white space (Python's ``str.strip``)."""
    return F.regexp_replace(text, rf"(?U)^{WS}+|{WS}+\z", "")


def lstrip_len(text: Column) -> Column:
    """Number of leading white-space characters."""
    return F.length(F.regexp_extract(text, rf"(?U)^{WS}*", 0))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Catalyst copies an expression wherever it is referenced; binding it as a
    lambda variable keeps an expensive value (a split, a regex result) from
    being recomputed for each use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def split_lines(text: Column) -> Column:
    """Ordered lines of a text; a final empty piece after a trailing break is dropped."""
    trimmed = F.regexp_replace(text, LINE_BREAK + r"\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, LINE_BREAK, -1))


def is_page_marker(line: Column) -> Column:
    """True when the whole line is a page marker."""
    return line.rlike(PAGE_MARKER)


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(text, F.lit(rf"(?U)[^\s\x{{1C}}-\x{{1F}}]+"), F.lit(0)))


def base_name(path: Column) -> Column:
    """Part of a path after the last '/'."""
    return F.substring_index(path, "/", -1)


def strip_extension(name: Column) -> Column:
    """File name without its last extension ('a.b.txt' gives 'a.b')."""
    return F.regexp_replace(name, r"(.)\.[^.]*\z", "$1")

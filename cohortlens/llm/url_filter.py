"""Verdicts on web pages from their addresses alone.

Site rules decide first.  Addresses without a rule are searched for vocabulary
terms with one Aho-Corasick automaton; a term counts where it stands between
characters that are not letters or digits.  One strict term or several distinct
soft terms block the page; a soft term counts once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary that comes with the library.
TERMS_FILE = Path(__file__).with_name("url_terms.txt")

_FOLD = {c: c + 32 for c in range(65, 91)}


class SiteRule(NamedTuple):
    """``site`` is a host and the beginning of a path, such as ``example.org/en/``."""

    site: str
    verdict: str


def read_terms(lines: Iterable[str]) -> tuple[frozenset[str], frozenset[str]]:
    """Strict and soft terms from lines such as ``soft en money: loan loans``; lines from '#' on are comments."""
    terms: dict[str, set[str]] = {"strict": set(), "soft": set()}
    for line in lines:
        kind, _, listed = line.partition("#")[0].partition(":")
        if listed.strip():
            terms[kind.split()[0]].update(listed.translate(_FOLD).split())
    return frozenset(terms["strict"]), frozenset(terms["soft"] - terms["strict"])


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z folded, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    address = rest.partition("#")[0].partition("?")[0]
    host, slash, path = address.partition("/")
    return host.translate(_FOLD), slash + path


def find_rule(host: str, path: str, rules: dict[str, list[tuple[str, SiteRule]]]) -> SiteRule | None:
    """The longest rule for the host or a domain above it whose path begins the page's."""
    best = None
    while host:
        for start, rule in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(rule.site) > len(best.site)):
                best = rule
        host = host.partition(".")[2]
    return best


def _automaton(strict, soft):
    import ahocorasick

    terms = ahocorasick.Automaton()
    for term, is_strict in {**dict.fromkeys(soft, False), **dict.fromkeys(strict, True)}.items():
        terms.add_word(term, (term, is_strict))
    terms.make_automaton()
    return terms


def is_rejected(url: str, terms, limit: int) -> bool:
    text, soft = url.translate(_FOLD), set()
    for end, (term, is_strict) in terms.iter(text):
        start = end - len(term) + 1
        if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
            continue
        if is_strict:
            return True
        soft.add(term)
    return len(soft) >= limit


def judge_urls(
    pages: DataFrame,
    rules: list[SiteRule],
    terms: tuple[Iterable[str], Iterable[str]] | None = None,
    limit: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row; ``verdict`` is allow or block.

    ``rule`` is null where the vocabulary decided.  A null address is allowed
    and has an empty host and path.  ``terms`` are the strict and the soft ones, by
    default those of ``url_terms.txt``; a word stands for itself alone, not for
    longer ones.  ``limit`` distinct soft terms block a page.  Repeated rows each
    get their verdict, and long addresses are searched whole.  Other columns are
    not read.
    """
    strict, soft = terms or read_terms(TERMS_FILE.read_text(encoding="utf-8").splitlines())
    by_host: dict[str, list[tuple[str, SiteRule]]] = {}
    for rule in rules:
        host, slash, path = rule.site.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule))

    def run(batches):
        automaton = _automaton(strict, soft)
        for batch in batches:
            out = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = find_rule(host, path, by_host)
                verdict = rule.verdict if rule else "block" if url and is_rejected(url, automaton, limit) else "allow"
                out.append((host, path, rule and rule.site, verdict))
            columns = [pa.array(c, pa.string()) for c in (zip(*out) if out else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["page_id", "host", "path", "rule", "verdict"])

    kept = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    return kept.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")

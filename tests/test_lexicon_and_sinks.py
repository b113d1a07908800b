"""Word-list scoring against a brute-force count, and exact round trips of the answer sinks."""

import json
import os
import re

import pytest

def words_of(text):
    # Maximal runs of letters, digits and apostrophes, lower-cased.
    return [w.lower() for w in re.findall(r"(?:[^\W_]|['’])+", text)]


def brute(texts, entries):
    cats = sorted({c for c, _ in entries})
    out = {}
    for key, text in texts.items():
        ws = words_of(text)
        for c in cats:
            pats = {e.lower() for cc, e in entries if cc == c}
            hits = 0
            for w in ws:
                if any(w == p or (p.endswith("*") and w.startswith(p[:-1])) for p in pats):
                    hits += 1
            out[(key, c)] = (len(ws), None if not ws else 100.0 * hits / len(ws))
    return out


def test_answers_csv_job_round_trips_whole_table(spark, sf001):
    from cohortlens.plans import splitting

    back = splitting.write_answers_csv(spark, sf001).collect()
    rows = splitting.answers(spark, sf001).select("student_file", "question", "answer").collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in rows)
    keys = [(r.student_file.encode(), int(r.question[1:])) for r in back]
    assert keys == sorted(keys)

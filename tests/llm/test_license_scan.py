import re

from cohortlens.llm.license_scan import BASE_PHRASES, gate_keywords, scan_licenses, scan_text, signature_rules

TEXTS = [
    "Licensed under the Apache License, Version 2.0. See http://www.apache.org/licenses/LICENSE-2.0",
    "the MIT-License and the mit license; CC BY 4.0, cc-by-sa 3.0",
    "limit license, accc by me, mitlicense",
    "GNU\nGeneral  Public—License",
    "gnu general public license " * 3,
    "", None, "...", "prose without any of it", "Été cc by",
]


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_base_phrases_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in scan_licenses(docs).collect():
        assert (row.n_words, sorted((f.first_word, f.label) for f in row.findings if f.base)) == brute_force(TEXTS[row.doc_id])


def labels(text):
    rules = signature_rules()
    return {f["label"] for f in scan_text(text, rules, gate_keywords(rules))[1] if not f["base"]}


def test_longer_and_stronger_statements_suppress_those_inside():
    assert labels("SPDX-License-Identifier: CC-BY-NC-SA-4.0") == {"cc-by-nc-sa"}
    assert labels("licensed under the GNU Lesser General Public License") == {"lgpl"}
    assert labels("Redistribution and use in source and binary forms, with or without modification, are permitted") == {"bsd"}
    assert labels("Mozilla Public License. Eclipse Public License") == {"mpl", "epl"}


def test_keywords_are_part_of_every_match():
    rules = signature_rules()
    assert len(rules) > 200
    for rule in rules:
        plain = rule.pattern.pattern.decode()[10:-9]
        for optional in (True, False):
            text = re.sub(r"\(\?![^()]*(?:\([^()]*\))?[^()]*\)", "", plain)
            text = re.sub(r"\[(.)[^]]*\]", r"\1", text).replace(".{1,80}?", "x")
            while "(?:" in text:
                text = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: m[1] if optional or not m[2] else "", text)
            text = re.sub(r"(.)\?", r"\1" if optional else "", text)
            if rule.pattern.fullmatch(text.encode()):
                assert rule.keyword in text.encode(), (rule.keyword, text)

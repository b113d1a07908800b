"""License statements in texts, found by ordered signature rules.

Texts are reduced to their words (A-Z folded, joined by single spaces), so a
signature is a phrase whatever stands between its words.  A rule's regular
expression runs only on texts that hold the rule's keyword.  Where detections
overlap, one that lies inside another of the same or a higher priority is
suppressed: ``cc by nc`` says more than ``cc by``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most license statements hold one of these.
COMMON_KEYWORDS = (
    b"licen", b"cc by", b"cc0", b"spdx", b"copyright", b"copyleft", b"public domain", b"all rights reserved",
    b"redistribution and use", b"permission is hereby", b"permission to use", b"creative commons", b"creativecommons",
    b"provided as is", b"without warranty",
)

# label | phrases, as alternatives | identifier in source headers. All in words.
LICENSES = """
agpl | gnu affero general public licen[sc]e;affero gpl;agpl ?v?3 | agpl 3 0
gpl-2 | gnu general public licen[sc]e (?:version|v) ?2;gnu gpl v?2;gpl ?v2;gpl version 2 | gpl 2 0
gpl-3 | gnu general public licen[sc]e (?:version|v) ?3;gnu gpl v?3;gpl ?v3;gpl version 3 | gpl 3 0
lgpl | gnu (?:lesser|library) general public licen[sc]e;gnu lgpl;lgpl ?v?[23] | lgpl [23] [01]
gfdl | gnu free documentation licen[sc]e;gfdl | gfdl 1 [123]
apache-1 | apache software licen[sc]e;apache licen[sc]e version 1 [01] | apache 1 [01]
apache-2 | apache licen[sc]e (?:version )?2(?: 0)?;apache 2 0 licen[sc]e | apache 2 0
bsd-2 | (?:simplified|2 clause) bsd licen[sc]e;bsd 2 clause;freebsd licen[sc]e | bsd 2 clause
bsd-3 | (?:new|revised|modified|3 clause) bsd licen[sc]e;bsd 3 clause | bsd 3 clause
bsd-4 | (?:original|old|4 clause) bsd licen[sc]e;bsd 4 clause | bsd 4 clause
bsd | bsd licen[sc]e;bsd style licen[sc]e | 0bsd
mit-0 | mit no attribution;mit 0 licen[sc]e | mit 0
mit | expat licen[sc]e;x11 licen[sc]e;mit x11 licen[sc]e | mit
isc | isc licen[sc]e;internet systems consortium licen[sc]e | isc
mpl | mozilla public licen[sc]e;mpl ?v?[12] [01] | mpl [12] [01]
epl | eclipse public licen[sc]e;epl v?[12] 0 | epl [12] 0
edl | eclipse distribution licen[sc]e | bsd 3 clause eclipse
cddl | common development and distribution licen[sc]e;cddl 1 [01] | cddl 1 [01]
cpl | common public licen[sc]e | cpl 1 0
ipl | ibm public licen[sc]e | ipl 1 0
eupl | european union public licen[sc]e;eupl v?1 [012] | eupl 1 [012]
artistic | artistic licen[sc]e;perl artistic licen[sc]e | artistic [12] 0
zlib | zlib licen[sc]e;zlib libpng licen[sc]e;libpng licen[sc]e | zlib
boost | boost software licen[sc]e;bsl 1 0 licen[sc]e | bsl 1 0
unlicense | the unlicense;unlicense org | unlicense
wtfpl | do what the fuck you want to public licen[sc]e;wtfpl | wtfpl
cc0 | cc0;creative commons zero;cc zero | cc0 1 0
public-domain | (?:in|into|to) the public domain;public domain (?:dedication|mark|work) | pddl 1 0
cc-by | creative commons attribution(?! (?:non|share|no)) | cc by [1234] [05]
cc-by-sa | cc by sa;creative commons attribution share ?alike | cc by sa [1234] [05]
cc-by-nc | cc by nc(?! (?:sa|nd));creative commons attribution non ?commercial(?! (?:share|no)) | cc by nc [1234] [05]
cc-by-nd | cc by nd;creative commons attribution no ?deriv(?:ative)?s? | cc by nd [1234] [05]
cc-by-nc-sa | cc by nc sa;creative commons attribution non ?commercial share ?alike | cc by nc sa [1234] [05]
cc-by-nc-nd | cc by nc nd;creative commons attribution non ?commercial no ?deriv(?:ative)?s? | cc by nc nd [1234] [05]
odbl | open database licen[sc]e;odbl | odbl 1 0
odc-by | open data commons attribution licen[sc]e;odc by | odc by 1 0
cdla | community data licen[sc]e agreement | cdla (?:permissive|sharing) 1 0
ogl | open government licen[sc]e | ogl uk [123] 0
etalab | licence ouverte;etalab open licen[sc]e | etalab 2 0
ofl | sil open font licen[sc]e;open font licen[sc]e | ofl 1 [01]
psf | python software foundation licen[sc]e;psf licen[sc]e | psf 2 0
python | python licen[sc]e | python 2 0
php | php licen[sc]e | php 3 0[01]?
ruby | ruby licen[sc]e | ruby
openssl | openssl licen[sc]e | openssl
postgresql | postgresql licen[sc]e | postgresql
ncsa | university of illinois open source licen[sc]e;illinois ncsa open source licen[sc]e | ncsa
afl | academic free licen[sc]e | afl 3 0
osl | open software licen[sc]e | osl [123] [01]
upl | universal permissive licen[sc]e | upl 1 0
ms-pl | microsoft public licen[sc]e;ms pl | ms pl
ms-rl | microsoft reciprocal licen[sc]e;ms rl | ms rl
apsl | apple public source licen[sc]e | apsl [12] 0
qpl | q public licen[sc]e | qpl 1 0
sspl | server side public licen[sc]e;sspl | sspl 1 0
busl | business source licen[sc]e | busl 1 1
elastic | elastic licen[sc]e | elastic 2 0
polyform | polyform (?:non ?commercial|small business|strict|shield|perimeter|internal use) licen[sc]e | polyform noncommercial 1 0 0
rail | responsible ai licen[sc]e;open ?rail(?: m)? | openrail
llama | llama [234]? ?community licen[sc]e | llama[234]?
mulan | mulan permissive software licen[sc]e;mulan psl | mulanpsl [12] 0
cecill | cecill(?: free software)? licen[sc]e;ce a c nrs inria licen[sc]e | cecill [12] [01]
vim | vim licen[sc]e | vim
tex | latex project public licen[sc]e;lppl | lppl 1 3c?
"""

# label | text that only this license holds.
CLAUSES = """
mit | permission is hereby granted free of charge to any person obtaining a copy
isc | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | neither the name of .{1,80}? may be used to endorse or promote products
bsd-4 | all advertising materials mentioning features or use of this software must display
apache-2 | www apache org licenses license 2 0
gpl | gnu org (?:licenses|copyleft) gpl
lgpl | gnu org (?:licenses|copyleft) lesser
unlicense | this is free and unencumbered software released into the public domain
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
cc0 | creativecommons org publicdomain zero
public-domain | creativecommons org publicdomain mark
cc-by | creativecommons org licenses by [1234]
cc-by-sa | creativecommons org licenses by sa
cc-by-nc | creativecommons org licenses by nc [1234]
cc-by-nd | creativecommons org licenses by nd
cc-by-nc-sa | creativecommons org licenses by nc sa
cc-by-nc-nd | creativecommons org licenses by nc nd
mpl | mozilla org mpl
all-rights-reserved | all rights reserved
"""

# Phrases that are always reported, whatever else is found around them.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keyword: bytes
    priority: int
    confidence: float
    base: bool = False


def _rule(label: str, phrase: str, priority: int, confidence: float, base: bool = False) -> Rule:
    plain = re.split(r"\(\?[:!].*?\)[?]?|\[[^]]*\][?]?|.[?*]|\.\{[^}]*\}\??|\(|\)|\|", phrase)
    keyword = max((part.strip() for part in plain), key=len)
    return Rule(label, re.compile(rf"(?<![^ ])(?:{phrase})(?![^ ])".encode()), keyword.encode(), priority, confidence, base)


def signature_rules() -> list[Rule]:
    """All rules, the highest priority first."""
    rules = [_rule(label, phrase, 1, 0.8, base=True) for phrase, label in BASE_PHRASES.items()]
    for line in LICENSES.strip().splitlines():
        label, phrases, identifier = (part.strip() for part in line.split(" | "))
        rules.append(_rule(label, f"spdx license identifier {identifier}(?: only| or later)?", 4, 1.0))
        for phrase in phrases.split(";"):
            rules.append(_rule(label, phrase, 2, 0.8))
            rules.append(_rule(label, f"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{phrase}", 3, 0.95))
    for line in CLAUSES.strip().splitlines():
        label, phrase = (part.strip() for part in line.split(" | "))
        rules.append(_rule(label, phrase, 1 if label == "all-rights-reserved" else 3, 0.5 if label == "all-rights-reserved" else 0.9))
    return sorted(rules, key=lambda rule: -rule.priority)


# Folds A-Z and turns every ASCII character that is no letter or digit into a space.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

FINDING = pa.struct(
    [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("base", pa.bool_()), ("confidence", pa.float64())]
)


def gate_keywords(rules: list[Rule]) -> list[bytes]:
    """Few keywords, one of which every text with a finding holds."""
    rare = {rule.keyword for rule in rules if not any(k in rule.keyword for k in COMMON_KEYWORDS)}
    return [*COMMON_KEYWORDS, *sorted(rare)]


def scan_text(text: str | None, rules: list[Rule], gates: list[bytes]) -> tuple[int, list[dict]]:
    """Number of words, and the findings that no other suppresses; base findings always stay."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    joined = b" ".join(words)
    if not any(gate in joined for gate in gates):
        return len(words), []
    found = []
    for rule in rules:
        if rule.keyword in joined:
            found += [(m.start(), -m.end(), -rule.priority, rule) for m in rule.pattern.finditer(joined)]
    found.sort(key=lambda f: f[:3])
    out, reach, at, word = [], {}, 0, 0
    for start, end, priority, rule in found:
        word, at = word + joined.count(b" ", at, start), start
        inside = any(p <= priority and far >= -end for p, far in reach.items())
        reach[priority] = max(reach.get(priority, 0), -end)
        if rule.base or not inside:
            length = joined.count(b" ", start, -end) + 1
            out.append({"label": rule.label, "first_word": word, "n_words": length, "base": rule.base, "confidence": rule.confidence})
    return len(words), out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, findings) for every row, from its whole text.

    A finding has a label, its first word (from 0), its number of words, whether
    it is one of the base phrases, and a confidence.  Null and empty texts have
    no words and no findings.  Other columns are not read.
    """

    def run(batches):
        rules = signature_rules()
        gates = gate_keywords(rules)
        for batch in batches:
            scanned = [scan_text(text, rules, gates) for text in batch.column(1).to_pylist()]
            columns = [pa.array([n for n, _ in scanned], pa.int64()), pa.array([f for _, f in scanned], pa.list_(FINDING))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "findings"])

    finding = "struct<label: string, first_word: long, n_words: long, base: boolean, confidence: double>"
    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, f"doc_id long, n_words long, findings array<{finding}>")

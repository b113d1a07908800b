"""Column-name cleaning for score export headers (names only, never data)."""

from __future__ import annotations

import re
import unicodedata


def clean_name(name: str) -> str:
    """One header to snake_case: 'BigWords' to 'big_words', 'WC' to 'wc'.

    Splits lower-to-upper case changes, turns runs of other characters into
    '_', lower-cases, trims edge underscores and puts 'x' before a leading
    digit.  Accented letters are reduced to ASCII first.
    """
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    out = re.sub(r"([a-z])([A-Z])", r"\1_\2", ascii_name)
    out = re.sub(r"[^A-Za-z0-9]+", "_", out).lower().strip("_")
    if not out:
        out = "x"
    if out[0].isdigit():
        out = "x" + out
    return out


def clean_names(names: list[str]) -> list[str]:
    """Clean every header; later copies of a name get the next free of '_2', '_3'."""
    taken: set[str] = set()
    out = []
    for name in map(clean_name, names):
        free, copy = name, 1
        while free in taken:
            copy += 1
            free = f"{name}_{copy}"
        taken.add(free)
        out.append(free)
    return out

"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each ``<query>.sql`` file is one query over views named like the tables.  A
file may include another as a subquery by writing ``{{name}}``; files whose
names start with '_' are shared building blocks, not queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _resolve(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"include cycle: {' -> '.join(seen + (name,))}")
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(" + _resolve(m.group(1), seen + (name,)) + ")", text)


def reference_sql() -> dict[str, str]:
    """Query name to self-contained SQL over views named like the tables."""
    return {p.stem: _resolve(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}

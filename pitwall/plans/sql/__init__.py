"""DuckDB SQL that states what each query returns, written independently of
the Spark plans and used by the tests as an oracle. Each file reads the raw
tables as views named after them (raw_laps, raw_sessions, ...).

A file may use another file's statement as a subquery by writing its name
in double braces, e.g. ``WITH results AS ({{fct_race_results}})``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def expand(sql: str, texts: dict[str, str]) -> str:
    """Replace each ``{{name}}`` with that statement, recursively."""
    def sub(match):
        body = texts[match.group(1)]
        lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
        return expand("\n".join(lines), texts)
    return _INCLUDE.sub(sub, sql)


def oracle_queries() -> dict[str, str]:
    """Query name -> standalone SQL text for every ``<name>.sql`` here."""
    texts = _raw()
    return {name: expand(sql, texts) for name, sql in texts.items()
            if not name.startswith("_")}

"""Reference SQL queries that specify each job's expected output.

Each spec lives in a ``sql`` directory next to its job, uses the DuckDB dialect, and references
tables by name. Specs favour clarity over speed; the tests compare every job with its spec. A spec
can include another as a subquery by writing its name in double braces.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether the named job has a SQL spec."""
    return name in _find_sql_files()


def load_sql_spec(name: str) -> str:
    """Return the named job's SQL spec, with includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql_spec(match[1])})", sql)

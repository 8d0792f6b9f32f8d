"""Loader for the DuckDB reference SQL, stored next to the queries, that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statement(query: Callable, name: str | None = None) -> str | None:
    """Return a query's reference SQL with shared CTEs included, or None if it has no SQL file.

    The SQL reads from views named after the input tables. ``name`` selects a different file in the
    query's directory, such as the exact version of an approximate query. A file's ``-- uses:`` line
    lists the CTEs in ``shared_sql`` that it depends on.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(body) | {name: body}
    return ctes

"""Reference DuckDB queries over the input tables, used to verify job output in tests.

Each file contains one SELECT, is named after its result, and may reference other files as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql_file(name: str) -> str | None:
    file = files(__name__) / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def _resolve_dependencies(name: str) -> dict[str, str]:
    query, queries = _read_sql_file(name), {}
    if query is None:
        return queries
    for table in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)):
        queries |= _resolve_dependencies(table)
    return queries | {name: query}


def build_statement(name: str) -> str:
    """Build a single SQL statement for the named file, with its dependencies as CTEs."""
    queries = _resolve_dependencies(name)
    if not queries:
        raise LookupError(f"there is no SQL for {name!r}")
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{query})" for table, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

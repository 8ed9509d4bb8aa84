"""Reference DuckDB SQL statements that define the plans' expected output, using the same table names.

They are an independent implementation that the plans are tested against. A statement may reference the
shared CTEs in ``sql/shared``; its dependencies are prepended in a ``WITH`` clause.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_statements() -> dict[str, str]:
    """Return a complete statement for each plan that has one."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    return {
        name: _with_shared_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in shared_ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(shared_ctes[name], shared_ctes), name)
        )
    )


def _with_shared_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_dependencies(sql, shared_ctes)
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if definitions else sql

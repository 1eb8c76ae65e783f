"""Reference SQL (DuckDB dialect) for the queries, reading the raw input tables by name.

The statements favour clarity over performance, and the tests compare each query with its reference
SQL. A statement can select from any other statement and from the shared CTEs in ``parts``.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries whose full result has a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query or shared CTE, including its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )

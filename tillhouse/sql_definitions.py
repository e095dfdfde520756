"""Independent reference definitions of the queries in DuckDB SQL, used by the tests to verify Spark results.

Each definition is a ``sql/<name>.sql`` file next to its query's code. It may select from the raw tables and from
the dependencies it declares in a ``-- uses: a, b`` line. A ``{{name}}`` placeholder inlines a definition as a
subquery, whose raw table names resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates and model outputs do not."""
    return name in _load_sql_files()


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({build_sql_statement(match[1])})",
        f"WITH {ctes}\nSELECT * FROM {name}",
    )

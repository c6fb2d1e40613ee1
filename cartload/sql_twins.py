"""Reference SQL: independent implementations of the queries, used by tests to verify results.

Each reference query lives in ``sql/<query>.sql`` next to the query's code. It is DuckDB SQL over
the source tables, written for clarity rather than scale. A ``-- uses: a, b`` line makes other
reference queries available to it as CTEs.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_reference_sql(name: str) -> bool:
    return name in _files()


def get_reference_sql(name: str) -> str:
    """Return a reference query as a single statement, with its dependencies included as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = _files()[query_name].read_text(encoding="utf-8").strip()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql}\n)" for query_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

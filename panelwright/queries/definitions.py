"""Reference definitions of the queries in DuckDB SQL, over views named after the source tables.

A SQL file can declare dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = (
        line.removeprefix(_USES_PREFIX)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    )
    return [
        *(
            cte_name
            for line in uses_lines
            for dependency in line.split()
            for cte_name in _resolve_dependencies(dependency)
        ),
        name,
    ]

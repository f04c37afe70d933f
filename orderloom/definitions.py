"""Reference SQL definitions used to test the Spark queries.

Each package stores them in its ``sql`` directory as DuckDB queries over views of the raw tables.
A definition declares its dependencies with lines such as ``-- uses: orders_clean``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)}


def names() -> list[str]:
    return list(_load_sql_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line
        for line in _load_sql_definitions()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [
        dep for line in lines for dep in line.removeprefix(_DEPENDENCY_PREFIX).split()
    ]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    *deps, _ = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(f"{dep} AS (\n{_load_sql_definitions()[dep]})" for dep in deps)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_definitions()[name]})"
        if deps
        else _load_sql_definitions()[name]
    )

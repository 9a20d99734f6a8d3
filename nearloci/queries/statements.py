"""Reference SQL queries, in the DuckDB dialect, that define the expected output of each analysis.

Each file in ``sql/`` contains one query over the collection's tables and is named after its result. A
``-- uses: a, b`` line declares dependencies on other files, whose results it can read as tables. ``${name}``
inlines another full statement, so CTEs in the enclosing ``WITH`` clause can shadow that statement's input tables.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build executable SQL for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_statement(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )

"""Reference implementations of the jobs, written as DuckDB SQL over the input tables.

Each package's ``sql/<name>.sql`` file contains one query. The queries share no logic with the Spark
code, so tests can compare the two. A ``-- uses: a, b`` line declares dependencies on other SQL
files, which are made available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name``."""
    direct_deps = (
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    )
    return [
        *dict.fromkeys(
            query for dep in direct_deps for query in _resolve_dependencies(dep)
        ),
        name,
    ]


def has_sql(name: str) -> bool:
    """Return whether a reference query called ``name`` exists."""
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained statement for the query ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{query} AS (\n{_load_sql_files()[query]})"
        for query in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

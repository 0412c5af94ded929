"""Reference implementations of the jobs in plain DuckDB SQL over the inputs, not tuned for scale.

The tests compare each job with the SQL file of the same name. A file can reference any other file
by name as if it were a table.
"""

import re
from functools import cache
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_bodies())


def build_statement(name: str) -> str:
    """Build a self-contained statement with all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_bodies()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_bodies() -> dict[str, str]:
    sql_files = [
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_bodies()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_bodies()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))

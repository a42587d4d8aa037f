"""Reference DuckDB SQL that defines the expected result of each exact query.

The SQL in `sql/` favors clarity over scalability, using plain joins and window functions.
Tests compare the Spark plans against it. Each file lists its dependencies in a `-- uses:` line.
To run another definition on custom inputs, a file shadows those tables and reads `FROM {name}`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return [
        dep
        for direct_dep in direct_deps
        for dep in (*_resolve_dependencies(direct_dep), direct_dep)
    ]


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the raw tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    sql = re.sub(
        r"FROM \{(\w+)\}",
        lambda match: f"FROM (\n{build_sql_definition(match[1])})",
        _read_sql(name),
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql

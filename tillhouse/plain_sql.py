"""Single-node SQL (DuckDB) reference implementations that the tests compare the jobs against.

Each package keeps its statements in its ``sql`` folder. A statement can read others as tables by
declaring them in a line such as ``-- uses: sources/sales, warehouse/dim_stores``.
"""

from __future__ import annotations

from importlib import resources

USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Load the statement ``<package>/<file name without .sql>`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name.split('/')[1]} AS (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in sql.splitlines():
        if line.startswith(USES_PREFIX):
            for name in line.removeprefix(USES_PREFIX).replace(",", " ").split():
                body = _read_sql(name)
                _collect_dependencies(body, dependencies)
                dependencies.setdefault(name, body)


def _read_sql(name: str) -> str:
    package, stem = name.split("/")
    return (resources.files(f"tillhouse.{package}") / "sql" / f"{stem}.sql").read_text(
        "utf-8"
    )

"""Reference SQL definitions of the queries, in DuckDB's dialect.

They implement the business rules directly, without the Spark plans' optimizations, so tests can
compare the two results. Each is stored in a `sql` directory next to its query. A `-- uses: a, b`
line declares the other definitions that it reads as tables.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_DEPENDENCY_PREFIX = "-- uses:"


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("**/sql/*.sql")}


def get_definition_sql(name: str) -> str:
    """Return self-contained SQL that computes the named result from the input tables."""
    return inline_dependencies(_read_sql_source(name))


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{source})" for name, source in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _read_sql_source(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"**/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of each dependency, keyed by name in topological order."""
    dependencies = {}
    for line in statement.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for name in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
                source = _read_sql_source(name)
                dependencies |= {**_resolve_dependencies(source), name: source}
    return dependencies

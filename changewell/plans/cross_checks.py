"""Reference SQL for the plans, used to validate their results against another engine.

Each file in ``sql/`` is named after its plan and is written for DuckDB, over views named after the tables.
The statements favour obvious correctness over performance. A first line ``-- uses: a, b as c`` includes the
files of those names from ``sql/shared/`` as common table expressions (CTEs), with ``b`` aliased to ``c``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each plan that has one, keyed by plan name."""
    sql_files = (
        path
        for path in (files(__package__) / "sql").iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): with_shared_sql(path.read_text("utf-8"))
        for path in sql_files
    }


def with_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's ``-- uses:`` directive."""
    ctes = _resolve_shared_sql(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _resolve_shared_sql(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    first_line = statement.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            name, _, alias = dependency.strip().partition(" as ")
            cte_sql = (files(__package__) / "sql" / "shared" / f"{name}.sql").read_text(
                "utf-8"
            )
            ctes |= _resolve_shared_sql(cte_sql) | {alias or name: cte_sql}
    return ctes

"""DuckDB reference statements used to cross-check query results.

Each file is named for what it computes and favours readability over scalability. A first line
``-- uses: a, b`` includes other files as CTEs; ``a as b`` substitutes file ``a`` for the input
table ``b``.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _read_statement(name: str) -> tuple[list[str], str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return [], sql
    return [
        dependency.strip()
        for dependency in header.removeprefix(_USES_PREFIX).split(",")
    ], body


def _collect_ctes(dependencies: list[str], ctes: dict[str, str]) -> None:
    for dependency in dependencies:
        name, _, alias = dependency.partition(" as ")
        nested_dependencies, body = _read_statement(name)
        _collect_ctes(nested_dependencies, ctes)
        ctes.setdefault(alias or name, body)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return a self-contained statement over the input tables, with its dependencies as CTEs."""
    dependencies, body = _read_statement(name)
    ctes: dict[str, str] = {}
    _collect_ctes(dependencies, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"

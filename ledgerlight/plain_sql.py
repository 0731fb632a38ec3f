"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check results in tests.

Each statement is stored in the ``sql`` directory of the package that defines its query. ``$name`` in a statement
refers to the result of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, ready to run against the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        template = Template(_SQL_FILES[cte_name].read_text(encoding="utf-8"))
        dependencies = template.get_identifiers()
        for dependency in dependencies:
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = template.substitute(
            {dependency: dependency for dependency in dependencies}
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

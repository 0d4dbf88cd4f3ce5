"""DuckDB reference implementations of the queries, used to independently verify the Spark code.

Each ``<name>.sql`` selects from the input tables and from other statements, declared on its first
line as ``-- uses: first, second``. The SQL favours clarity and correctness over performance.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    entries = resources.files(__package__).iterdir()
    return sorted(entry.name[:-4] for entry in entries if entry.name.endswith(".sql"))


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
    uses_match = _USES_PATTERN.match(sql)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        if dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql


def build_statement(name: str) -> str:
    """Build an executable statement with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

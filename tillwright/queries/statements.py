"""DuckDB SQL reference implementations of the queries, used to cross-check their results.

NAME.sql is stored next to the query called NAME. It can reference the input tables by name, as well as
other statements declared as dependencies on its first line, e.g. `-- uses: sales_lines, margin_pricing`.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_statement_names() -> list[str]:
    return list(_SQL_FILES)


def load_statement(name: str) -> str:
    """Return a self-contained SQL statement, with its dependencies inlined as common table expressions."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        header = sql_by_name[current].partition("\n")[0]
        dependencies[current] = (
            header.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if header.startswith(_USES_PREFIX)
            else []
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""Load the ``.sql`` files stored next to the jobs, which reimplement each job in DuckDB SQL.

They are independent reference implementations, used for testing and as documentation. A file selects from the
input tables and from other files, which it declares as dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    graph = {name: dependencies}
    for dep in dependencies:
        graph |= _build_dependency_graph(dep)
    return graph


def load_statement(name: str) -> str:
    """Build a self-contained query for ``<name>.sql``, with its dependencies as common table expressions."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

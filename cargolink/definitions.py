"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these definitions in its ``sql`` folder, one file per result. They favour clear
correctness over performance, and the tests validate the Spark jobs against them. A file declares
its dependencies on other definitions in a comment line starting with ``-- uses:``. To run a
definition over different inputs, use a ``{{name}}`` placeholder to inline its full statement.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    return [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_sources()[name])
        for dep in line.split(",")
    ]


def list_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_sql_sources())


def build_sql_definition(name: str) -> str:
    """Build one SQL statement that computes ``name`` from views named after the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in dependencies:
            dependencies[cte_name] = _get_dependencies(cte_name)
            pending.extend(dependencies[cte_name])
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_sources()[cte_name]})"
        for cte_name in cte_order
    )
    expanded_ctes = _PLACEHOLDER_PATTERN.sub(
        lambda match: build_sql_definition(match[1]), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"

"""DuckDB SQL reference implementations of the queries, used by tests to verify Spark results.

Each file contains one SELECT, is named after its result, and may reference other files as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def defined_names() -> set[str]:
    """Return the names of all queries that have a SQL file."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str, existing_tables: frozenset[str] = frozenset()) -> str:
    """Build the SQL for ``name``, with a CTE for each dependency not in ``existing_tables``."""
    cte_names = defined_names() - existing_tables
    sql_by_step: dict[str, str] = {}
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        step = pending.pop()
        sql_by_step[step] = (_SQL_DIR / f"{step}.sql").read_text(encoding="utf-8")
        deps[step] = sorted(
            cte_names.intersection(_TABLE_NAME_PATTERN.findall(sql_by_step[step]))
        )
        pending += [dep for dep in deps[step] if dep not in sql_by_step]
    sorted_steps = TopologicalSorter(deps).static_order()
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql_by_step[step]})" for step in sorted_steps
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

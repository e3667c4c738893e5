"""DuckDB SQL reference implementations of the exact queries, used by tests to verify results."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the reference SELECT statement for the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")

"""DuckDB reference queries over the input tables, used by tests to cross-check plan results.

``NAME.sql`` corresponds to the plan of the same name and may reference the CTEs defined in ``terms``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return list(_read_sql_files(files(__name__)))


def build_plan_sql(plan_name: str) -> str:
    """Return a plan's reference query, prefixed with the CTEs it uses."""
    query = (files(__name__) / f"{plan_name}.sql").read_text("utf-8")
    ctes = _read_sql_files(files(__name__) / "terms")
    used_ctes = [
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in ctes.items()
        if re.search(rf"\b{name}\b", query)
    ]
    return (
        f"WITH {', '.join(used_ctes)}\nSELECT * FROM (\n{query})"
        if used_ctes
        else query
    )

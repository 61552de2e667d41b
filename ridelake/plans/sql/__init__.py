"""Reference DuckDB queries that define each job's expected output from the raw tables.

The queries favour clarity over speed. Tests compare job output against them; no job runs them.
A file can declare dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

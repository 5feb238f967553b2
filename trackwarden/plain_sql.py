"""Reference implementations of the queries in plain DuckDB SQL.

Each `<package>/sql/<name>.sql` file holds one SELECT that may reference the input tables and other such files by
name. The files favour readability over scalability. They never run on Spark: they document the expected
results, and the tests compare the Spark jobs against them.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str, extra_ctes: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for a definition. `extra_ctes` adds definitions or substitutes for input tables."""
    sql_by_name = {**definitions(), **(extra_ctes or {})}
    ordered_ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ordered_ctes:
                add_cte(dependency)
        ordered_ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"

"""Reference queries in DuckDB SQL for validating job results against an independent engine.

The ``sql`` directories next to the jobs contain one ``SELECT`` per file. A query can reference the input tables
and any other file by name; ``sql/terms`` holds shared definitions, such as valid zones or the mosaic.
A directive like ``-- reads request_shapes as shapes`` substitutes one definition for another throughout the query.
The queries favour readability over performance and are intended for small tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_crosscheck(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return name in _load_sql_statements()


def crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named result, including its transitive dependencies as CTEs."""
    statements = dict(_load_sql_statements())
    for replacement, alias in re.findall(
        r"^-- reads (\w+) as (\w+)$", statements[name], re.MULTILINE
    ):
        statements[alias] = f"SELECT * FROM {replacement}\n"
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if table in statements and table not in ctes:
                add_cte(table)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

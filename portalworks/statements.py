"""Reference DuckDB SQL queries that define each job's expected output.

The queries live in a ``sql`` directory next to the jobs, read the input tables by name, and share no logic
with the Spark code, so the tests compare the two. A query may select from any other.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def load_sql(name: str) -> str:
    """Return a self-contained query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

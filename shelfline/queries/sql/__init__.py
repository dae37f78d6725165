"""DuckDB SQL versions of the queries, used to independently verify the Spark plans.

Each file contains one ``SELECT`` and is named after its result. Files in ``shared/`` are reusable CTEs.
A ``-- uses:`` line declares a file's dependencies, where ``x as y`` substitutes file ``x``
for the input table ``y``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """List the names of queries that have a SQL file, excluding shared CTEs."""
    return [name for name, path in SQL_FILES.items() if path.parent.name != "shared"]


def build_duckdb_sql(query_name: str) -> str:
    """Build a query's SQL with its dependencies as CTEs. Expects views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        name, _, alias = reference.partition(" as ")
        sql = SQL_FILES[name].read_text(encoding="utf-8")
        for line in USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or name, sql)

    add_cte(query_name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {query_name}"
    )

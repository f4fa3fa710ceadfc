"""Reference SQL implementations of the queries, in DuckDB's dialect.

A query's SQL is in <query name>.sql next to its module. It reads the lake's tables as views of the
same name, and may also reference the CTEs in shared_sql/ as tables. The SQL favours obvious
correctness over performance, and the tests validate the queries against it.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def equivalent_sql(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if it has none."""
    file = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(file.read_text(encoding="utf-8")) if file.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend a WITH clause for the shared CTEs that a statement uses, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for file in sorted(_SHARED_SQL_DIR.glob("*.sql")):
            if file.stem not in ctes and re.search(
                rf"\b(?:FROM|JOIN) {file.stem}\b", sql
            ):
                body = file.read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[file.stem] = body

    collect_ctes(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"

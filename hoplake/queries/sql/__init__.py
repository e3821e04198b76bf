"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

The statements favour clarity and correctness over performance. They read views named after the
input tables, and ``{{name}}`` is a placeholder for the shared subquery in ``parts/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query, with shared subqueries expanded."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the corresponding shared subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement('parts/' + match[1])})",
        sql,
    )

"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

Each defines a query's expected result with default parameters and is written for clarity rather
than scale. The tests compare the Spark queries against them. A ``{name}`` placeholder in a file
expands to a subquery: either another query or one of the shared fragments in ``parts``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Load a query as a self-contained SELECT statement, expanding placeholders recursively."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.exists() else _SQL_DIR / "parts" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_query_sql(match[1])})", template
    )

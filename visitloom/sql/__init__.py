"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps the SQL for its queries in its own `sql` folder. The statements are written for clarity, without
the skew handling of the Spark jobs, and the tests validate the jobs' results against them. Shared definitions, such
as a valid timestamp or a session, are declared once as CTEs in `terms.sql`.
"""

from collections.abc import Callable
from importlib import import_module, resources


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if it has no SQL equivalent."""
    package = import_module(query.__module__).__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the shared CTEs."""
    shared_ctes = (resources.files(__name__) / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"

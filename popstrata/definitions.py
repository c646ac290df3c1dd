"""Reference SQL queries that document each result and serve as an independent check of the Spark jobs.

Each package stores its queries in a ``sql`` directory. They are written for DuckDB and read the source tables
and the CTEs in ``layers.sql``.
"""

from importlib.resources import files

from popstrata.registry import PACKAGES

_PACKAGE = files("popstrata")
_SQL_FILES = {
    sql_file.name.removesuffix(".sql"): sql_file
    for package in PACKAGES
    if (_PACKAGE / package / "sql").is_dir()
    for sql_file in (_PACKAGE / package / "sql").iterdir()
}


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all queries that have a SQL definition."""
    return sorted(_SQL_FILES)


def with_layer_ctes(query: str) -> str:
    """Prepend the layer CTEs to a query on Silver or Gold, so that it depends only on the source tables."""
    return f"{(_PACKAGE / 'layers.sql').read_text('utf-8')}\nFROM (\n{query}\n)"


def get_sql_definition(name: str) -> str:
    """Return the SQL for the named query, including the layer CTEs."""
    return with_layer_ctes(_SQL_FILES[name].read_text("utf-8"))

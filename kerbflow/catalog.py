"""Registry of built-in queries, with reference SQL for those that return exact results.

A query takes a session and a data directory, and returns a DataFrame. Its DuckDB reference SQL is
in a file of the same name next to its code, and builds on the shared CTEs in ``terms.sql``.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from kerbflow import streaming
from kerbflow.plans import audits, emissions, ingest, models, network, traffic

_PACKAGES = (streaming, ingest, audits, emissions, traffic, network, models)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a complete SQL statement."""
    ctes = (files(__package__) / "terms.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{query})"


def sql_statements() -> dict[str, str]:
    """Return the complete reference SQL for each query that has a SQL file.

    The statements read from views named after the input tables.
    """
    sql_files = {
        name: files(package) / f"{name}.sql"
        for package in _PACKAGES
        for name in package.__all__
    }
    return {
        name: with_shared_ctes(file.read_text())
        for name, file in sql_files.items()
        if file.is_file()
    }

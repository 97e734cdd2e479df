"""Discovery of the predefined queries by name, and lookup of their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "exports",
    "snapshot",
    "report",
    "dashboard",
    "audits",
    "insights",
    "network",
    "estimates",
    "learning",
    "feeds",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the raw tables, or None if it has none.

    The SQL is written for clarity rather than scale. Tests compare the query's output against it.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (``kept``, ``joined``, etc.) to a SQL statement."""
    cte_file = resources.files(__package__) / "row_sets.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{statement})"

"""Discover the built-in queries, which are the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "ingestion",
    "models",
    "plans",
    "history",
    "quality",
    "maintenance",
    "analysis",
    "learning",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a table source, then its own parameters."""
    modules = [import_module(f"spokeflow.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's reference implementation in DuckDB SQL over the source tables, or None if it has none.

    The jobs never run this SQL. It is written for clarity, and the tests validate job output against it.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text() if sql_path.is_file() else None

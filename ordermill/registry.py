"""Registry of named queries: the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "loading",
    "quality",
    "reports",
    "products",
    "snapshots",
    "changes",
    "streaming",
    "customers",
    "deliveries",
    "estimates",
    "models",
)


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"ordermill.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's independent DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

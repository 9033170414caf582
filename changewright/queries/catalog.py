"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "flatten",
    "change_key",
    "steps",
    "change_log",
    "replica",
    "history",
    "unloads",
    "audits",
    "monitoring",
    "custody",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, in definition order."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None for estimates, models and previews."""
    return getattr(
        import_module(f"{query.__module__}_sql"), f"{query.__name__.upper()}_SQL", None
    )

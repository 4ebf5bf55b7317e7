"""Predefined reports over a folder of input tables.

Each report is a function that takes ``(spark, folder)``. If it can be expressed in plain SQL, a
``<NAME>_SQL`` constant next to it holds the equivalent DuckDB query, and the tests check that the
results match. Reports that write output use a scratch folder.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "registry",
    "enrichment",
    "eligibility",
    "overview",
    "explorer",
    "filters",
    "matching",
    "debt",
    "markets",
    "ownership",
    "streams",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all report functions, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return a report's equivalent SQL query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    changes,
    dumps,
    estimates,
    graph,
    ranking,
    reports,
    sampling,
    steps,
    study,
)

QUERY_MODULES = (
    dumps,
    sampling,
    graph,
    ranking,
    reports,
    changes,
    estimates,
    study,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

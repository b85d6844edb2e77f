"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.queries import (
    clients,
    collecting,
    dashboards,
    dimensions,
    history,
    inbox,
    loads,
    operations,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loads,
    inbox,
    dimensions,
    quality,
    operations,
    dashboards,
    history,
    clients,
    collecting,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

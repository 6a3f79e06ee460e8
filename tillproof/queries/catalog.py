"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillproof.queries import (
    dashboard,
    diagnosis,
    fact,
    inputs,
    loads,
    logs,
    predictions,
    quality,
    reconciliation,
    sales,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    validation,
    inputs,
    fact,
    reconciliation,
    diagnosis,
    loads,
    quality,
    logs,
    dashboard,
    sales,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, grouped by module."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

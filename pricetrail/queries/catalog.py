"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries import (
    checks,
    conversions,
    feeds,
    history,
    landing,
    loading,
    predictions,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` that match the query signature."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__.values()) == [SparkSession, str, DataFrame]
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return discover_queries(
        feeds,
        landing,
        history,
        loading,
        checks,
        reports,
        predictions,
        streams,
        conversions,
    )

"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.queries import (
    alerts,
    anomalies,
    daily,
    forecasts,
    ledger,
    publishing,
    reports,
    search,
    statements,
    streams,
)

_QUERY_MODULES = (
    statements,
    ledger,
    alerts,
    anomalies,
    daily,
    publishing,
    forecasts,
    search,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

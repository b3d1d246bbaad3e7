"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunwake.plans import (
    classification,
    cleaning,
    exploration,
    features,
    forecasts,
    ingest,
    olap,
    regimes,
    rules,
    warehouse,
)

QUERY_MODULES = (
    ingest,
    cleaning,
    warehouse,
    olap,
    features,
    exploration,
    rules,
    classification,
    forecasts,
    regimes,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find all public functions defined in ``QUERY_MODULES`` that return a DataFrame."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }

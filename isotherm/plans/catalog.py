"""Lookup of predefined queries by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans import (
    charts,
    climate,
    ingest,
    models,
    progress,
    quality,
    statistics,
    store,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    modules = (
        ingest,
        progress,
        statistics,
        store,
        charts,
        climate,
        quality,
        models,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

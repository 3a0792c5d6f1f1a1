"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans import (
    anomalies,
    dashboards,
    ingest,
    loads,
    models,
    monitoring,
    quality,
    streams,
    topics,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            topics,
            loads,
            models,
            quality,
            dashboards,
            monitoring,
            anomalies,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

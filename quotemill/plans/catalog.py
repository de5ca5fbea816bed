"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import (
    analytics,
    ingest,
    maintenance,
    marts,
    models,
    reports,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, marts, reports, maintenance, streams, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

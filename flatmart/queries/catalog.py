"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatmart.queries import (
    dashboard,
    geocoding,
    incremental,
    learning,
    loading,
    market,
    models,
    places,
    quality,
    streams,
)

_QUERY_MODULES = (
    loading,
    geocoding,
    models,
    quality,
    incremental,
    dashboard,
    market,
    places,
    streams,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}

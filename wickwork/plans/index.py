"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import (
    analytics,
    changes,
    dashboard,
    ingestion,
    learning,
    quality,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    changes,
    serving,
    streams,
    dashboard,
    quality,
    analytics,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Map names to public plan functions that take only ``spark`` and ``data_dir`` positionally."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    positional = [
        param.name for param in parameters if param.kind is not param.KEYWORD_ONLY
    ]
    return positional == ["spark", "data_dir"] and not function.__name__.startswith("_")

"""Registry of built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions in `fraudloom.queries` by name, skipping `*_sql` modules."""
    names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.endswith("_sql")
    )
    modules = (importlib.import_module(f"{queries.__name__}.{name}") for name in names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

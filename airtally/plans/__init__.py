"""Predefined queries. Each is a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the raw tables as `<name>.parquet`. Queries that persist data write to a new
directory under `spark.checkpoint.dir`; to set the output path, call the underlying job directly.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by function name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

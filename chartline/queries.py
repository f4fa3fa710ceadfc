"""Discovery of queries: functions that take a Spark session and the lake's data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartline import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Find public functions in plans and streaming whose first parameters are (spark, data_dir)."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                param_names = list(inspect.signature(function).parameters)
                if param_names[:2] == ["spark", "data_dir"] and not name.startswith(
                    "_"
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))

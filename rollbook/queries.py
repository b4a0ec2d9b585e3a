"""Query discovery. A query requires only a Spark session and a directory of registers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "analysis", "network", "models", "steps")


def available_queries() -> dict[str, Query]:
    """Return, by name, the public functions that require exactly ``spark`` and ``data_dir``."""
    queries = {}
    for package in (importlib.import_module(f"rollbook.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if not name.startswith("_") and _is_query(function):
                    queries[name] = function
    return queries


def _is_query(function) -> bool:
    if not inspect.isfunction(function):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]

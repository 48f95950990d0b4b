"""Discovery of the named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursewatch import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions with positional parameters ``(spark, data_dir)``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = inspect.getfullargspec(function).args == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return dict(sorted(queries.items()))

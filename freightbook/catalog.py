"""Discovery of named queries: the library's public functions taking ``(spark, snapshot_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from freightbook import audits, models, plans, reports

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, in alphabetical order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, audits, reports, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", "snapshot_dir"]
    }
    return dict(sorted(queries.items()))

"""Every job and report, exposed as a function of ``(spark, data_dir)`` so that it can be run by name.

``data_dir`` holds the raw tables as ``<table>.parquet``. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the job in ``rowmend.jobs`` or ``rowmend.streaming``
directly to choose the output path. Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant
after the function holds the equivalent DuckDB query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the query functions in this package and return them keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

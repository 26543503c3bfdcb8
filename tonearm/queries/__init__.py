"""Predefined queries over a data directory. Every query is a function that takes `(spark, data_dir)`.

`data_dir` contains one `<table>.parquet` per table. Queries that write output use scratch space;
to persist the output, call the underlying job with your own output directory.

Queries that can be expressed in plain SQL have a matching `..._SQL` constant, written in DuckDB's dialect
against views named after the tables. The tests check each query against its reference SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "artists",
    "catalog",
    "clusters",
    "features",
    "genres",
    "metadata",
    "recommendations",
    "similarity",
    "streams",
    "track_files",
    "trends",
    "updates",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name. A query is any public function defined in a topic module."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

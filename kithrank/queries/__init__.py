"""Predefined queries over a folder of input tables. Each is a function of ``(spark, data_dir)``.

Queries apply the library's operators and jobs to a ``Dataset``. All writes go to scratch folders and scratch
databases, so a query never modifies its input. The ``sql`` folder contains DuckDB reference implementations
of most queries, which the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "tables",
    "storage",
    "merges",
    "requests",
    "reports",
    "graph",
    "streams",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries keyed by name, in definition order."""
    module = importlib.import_module(f"{__name__}.{area}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }

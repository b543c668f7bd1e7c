"""Registry of built-in queries, keyed by name.

Each query takes a SparkSession and a data directory. Queries that write tables also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "lotwatch.plans.queries",
    "lotwatch.sources.queries",
    "lotwatch.upkeep.queries",
    "lotwatch.quality.queries",
    "lotwatch.reports.queries",
    "lotwatch.models.queries",
    "lotwatch.streaming.queries",
    "lotwatch.steps.load",
    "lotwatch.steps.audit",
    "lotwatch.steps.values",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }

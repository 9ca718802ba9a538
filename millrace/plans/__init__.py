"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

A plan runs jobs and analyses on the tables of a `Dataset`. Any output is written to a new `Workspace`
under the shared directory, never to the dataset. If a plan can be expressed in SQL, `sql/<plan>.sql` provides
an equivalent DuckDB query as an independent check.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    documents,
    hardware,
    learning,
    live,
    point_quality,
    points,
    readings,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    streams,
    points,
    point_quality,
    readings,
    documents,
    reports,
    hardware,
    live,
    learning,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return DuckDB queries keyed by plan name. They read from views named after the dataset's tables."""
    sql_files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }

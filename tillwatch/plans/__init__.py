"""Predefined jobs and reports. Each takes a SparkSession and the input data directory and returns a DataFrame.

Plans that write output use a new directory under `spark.checkpoint.dir` and return the data read back from it. For
permanent tables, use the classes in `tillwatch.storage` and `tillwatch.streaming` with your own paths.

A module's `_sql` counterpart holds equivalent DuckDB reference queries; the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "services",
    "screening",
    "detection",
    "live",
    "stores",
    "dashboards",
    "audits",
    "monitoring",
    "investigation",
    "tuning",
    "estimates",
    "learning",
)


def get_plans(area: str) -> dict[str, Plan]:
    """Return the plans defined in one of `AREAS`, keyed by name."""
    module = import_module(f"{__name__}.{area}")
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: plan
        for name, plan in functions.items()
        if plan.__module__ == module.__name__ and name[0] != "_"
    }


def get_sql_statements(area: str) -> dict[str, str]:
    """Return an area's DuckDB reference queries by plan name, omitting plans with no exact SQL equivalent."""
    sql_module_name = f"{__name__}.{area}_sql"
    sql_namespace = (
        vars(import_module(sql_module_name)) if find_spec(sql_module_name) else {}
    )
    return {
        name: sql_namespace[name.upper()]
        for name in get_plans(area)
        if name.upper() in sql_namespace
    }


def all_plans() -> dict[str, Plan]:
    """Return the plans from all areas, keyed by name."""
    return {name: plan for area in AREAS for name, plan in get_plans(area).items()}

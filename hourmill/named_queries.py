"""Discover named queries: functions that take a SparkSession and a snapshot directory."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "analytics", "streaming", "graph", "models")

NamedQuery = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, NamedQuery]:
    """Return the functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def named_queries(*packages: str) -> dict[str, NamedQuery]:
    """Load the queries from each package's ``queries`` module. Defaults to all ``PACKAGES``."""
    modules = (
        importlib.import_module(f"hourmill.{name}.queries")
        for name in packages or PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }

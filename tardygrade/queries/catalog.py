"""Look up queries by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "files",
    "charges",
    "history",
    "profiles",
    "matrices",
    "metrics",
    "training",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

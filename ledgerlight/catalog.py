"""Catalog of the built-in payment disclosure queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "estimates",
    "incremental",
    "learning",
    "matching",
    "model",
    "network",
    "plans",
    "quality",
    "reports",
    "sources",
    "staging",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions defined in each package's ``queries`` module."""
    queries = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"ledgerlight.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return queries

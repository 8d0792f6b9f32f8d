"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_DOMAINS = (
    "offers",
    "orders",
    "baskets",
    "catalog",
    "moderation",
    "topics",
    "search",
    "metrics",
    "alerts",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each domain's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"marketflow.plans.{domain}.queries")
        for domain in QUERY_DOMAINS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

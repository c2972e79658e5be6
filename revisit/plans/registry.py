"""Registry of all public functions in the ``queries`` modules, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "audience",
    "cadence",
    "deciles",
    "features",
    "fitting",
    "lifecycle",
    "monitoring",
    "performance",
    "scoring",
    "streams",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        import_module(f"revisit.plans.{package}.queries") for package in _QUERY_PACKAGES
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

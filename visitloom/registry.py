"""Registry of the built-in queries of all packages. Each query takes a Spark session and a dataset folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "operators",
    "jobs",
    "reports",
    "mining",
    "sketches",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"visitloom.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

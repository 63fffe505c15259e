"""Discover the queries available to the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from tidygrid import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public `(spark, data) -> DataFrame` functions, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
        if not module_info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )

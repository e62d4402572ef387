"""Discover named queries and their SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundmill import queries


class NamedQuery(NamedTuple):
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, NamedQuery]:
    """Find all public functions in this package whose first two parameters are `spark, folder`."""
    queries_by_name = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        module = import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "folder"]:
                queries_by_name[name] = NamedQuery(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries_by_name.items()))

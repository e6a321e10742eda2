"""Predefined queries. Each is a function of ``(spark, folder)`` that runs on a snapshot.

A query runs an operator or job over full tables with fixed parameters. Jobs that write output use
scratch space, and their queries read that output back and return it.

Where a query can be expressed in plain SQL, a DuckDB reference implementation follows it as
``<NAME>_SQL``. The SQL favors clarity over scalability, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def catalog() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]:
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries.items()))

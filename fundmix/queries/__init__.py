"""Entry points for all jobs and analyses, each with the signature ``(spark, data_dir)``.

Each query calls a library function with its input tables and default parameters. Queries that publish tables
write to a new directory under ``spark.checkpoint.dir`` and return the reloaded data; call the underlying
function to publish to a permanent location.

Most queries have a matching ``..._SQL`` constant, a reference implementation in plain DuckDB SQL that
defines the expected result and is not designed to scale. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "core",
    "files",
    "maintenance",
    "audits",
    "analytics",
    "network",
    "models",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }

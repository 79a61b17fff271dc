"""Ready-to-run jobs: each reads raw tables from ``data_dir`` and returns its result as a DataFrame.

A job that writes tables stores them under ``out_dir`` (by default, a new directory under
``spark.checkpoint.dir``) and returns the data read back from them.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "connectors",
    "streams",
    "store",
    "upkeep",
    "warehouse",
    "quality",
    "monitoring",
    "sharding",
    "analytics",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in one of this package's modules."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}") for module_name in AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

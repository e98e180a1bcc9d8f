"""End-to-end jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``work_dir``: pass the same directory to reuse completed outputs, or omit it to create a new one
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs exported by this package's modules, keyed by name."""
    modules = (
        import_module(info.name) for info in iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }

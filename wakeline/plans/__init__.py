"""End-to-end jobs over a data directory: read the tables, run the operators, write the outputs.

Every plan is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Plans that
write data take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

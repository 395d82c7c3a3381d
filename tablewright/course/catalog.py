"""Discovery and lookup of course jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright import course

_SUPPORT_MODULES = ("catalog", "tables")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{course.__name__}.{module.name}")
        for module in pkgutil.iter_modules(course.__path__)
        if module.name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

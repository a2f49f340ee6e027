"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from landgauge import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs of all modules in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions with positional parameters ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(inspect.unwrap(function)).args
        == ["spark", "data_dir"]
    }

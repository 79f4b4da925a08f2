"""Job discovery. A job is any public function whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch, streaming and model jobs, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if not name.startswith("_")
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]

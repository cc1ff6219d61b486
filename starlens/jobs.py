"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starlens import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Collect the jobs from every module in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for name, member in vars(module).items():
        if inspect.isfunction(member) and member.__module__ == module.__name__:
            leading_params = list(inspect.signature(member).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = member
    return jobs

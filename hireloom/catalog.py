"""Discovery of this package's jobs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("hireloom.jobs", "hireloom.plans", "hireloom.streaming")


def discover_jobs() -> dict[str, Job]:
    """Collect `get_module_jobs` from every module in the job packages, in module order."""
    jobs = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that require exactly ``(spark, source)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source",
    ]


def writes_output(job: Job) -> bool:
    """Return whether the job writes tables to a ``target``."""
    return "target" in inspect.signature(job).parameters

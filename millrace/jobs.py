"""Discovery of the jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("millrace.plans", "millrace.streaming", "millrace.models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in the job packages that take `spark` followed by `source` or `extracts`."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(func)
                ):
                    jobs[name] = func
    return dict(sorted(jobs.items()))


def _is_job(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] in (
        ["spark", "source"],
        ["spark", "extracts"],
    )

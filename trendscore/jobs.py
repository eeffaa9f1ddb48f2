"""Discover the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from trendscore import models, plans, streaming

Job = Callable[..., DataFrame]

_NON_JOB_MODULES = {"trendscore.plans.inputs"}


def all_jobs() -> dict[str, Job]:
    """Return the job packages' public functions whose first parameters are ``(spark, location)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name in _NON_JOB_MODULES:
                continue
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "location"]
                if (
                    function.__module__ == module_info.name
                    and has_job_signature
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs

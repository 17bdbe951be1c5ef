"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from types import ModuleType

from weirhouse.plans import (
    access,
    activity,
    exports,
    grants,
    learning,
    loads,
    reads,
    streams,
    writes,
)
from weirhouse.plans.inputs import Job

JOB_MODULES = (
    access,
    grants,
    reads,
    writes,
    exports,
    loads,
    activity,
    streams,
    learning,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind == param.KEYWORD_ONLY
    }

"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from basketweave.plans import (
    campaigns,
    estimates,
    evaluation,
    networks,
    patterns,
    recommendations,
    reports,
    rules,
    text_files,
)

Job = Callable[..., DataFrame | None]

JOB_MODULES = (
    text_files,
    recommendations,
    rules,
    patterns,
    networks,
    evaluation,
    campaigns,
    reports,
    estimates,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in `modules`; each takes a SparkSession first."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_data_folder_jobs() -> dict[str, Job]:
    """Return the jobs whose only required parameters are `spark` and `data_dir`."""

    def get_required_params(job: Job) -> list[str]:
        parameters = inspect.signature(job).parameters.values()
        return [param.name for param in parameters if param.default is param.empty]

    return {
        name: job
        for name, job in discover_jobs().items()
        if get_required_params(job) == ["spark", "data_dir"]
    }

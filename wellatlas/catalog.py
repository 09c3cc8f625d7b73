"""Registry of runnable jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wellatlas.jobs import (
    audits,
    downloads,
    etl,
    indicators,
    intake,
    loads,
    models,
    profiles,
    refresh,
    tables,
    wellbeing,
)
from wellatlas.streaming import jobs as streams

JOB_MODULES = (
    etl,
    downloads,
    intake,
    profiles,
    audits,
    tables,
    wellbeing,
    indicators,
    models,
    loads,
    refresh,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function in a job module whose first parameters are ``(spark, data_dir)``.
    """
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

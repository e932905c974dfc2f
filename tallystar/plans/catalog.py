"""Registry of built-in jobs, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystar.plans import (
    batting,
    betting,
    bin_counts,
    intake,
    job_search,
    listings,
    loading,
    portfolio,
    readings,
    reports,
    root_causes,
    sales,
    screening,
    wealth,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    loading,
    intake,
    sales,
    listings,
    portfolio,
    root_causes,
    screening,
    job_search,
    readings,
    bin_counts,
    betting,
    wealth,
    batting,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""All jobs by name. A job takes a session and a data folder, and any options by keyword."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from playframe.analytics import jobs as analytics
from playframe.models import jobs as models
from playframe.plans import jobs as plans
from playframe.quality import jobs as quality
from playframe.rules import details, games, players, plays, responses
from playframe.sources import jobs as sources
from playframe.streaming import jobs as streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that the modules define."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    sources,
    plans,
    quality,
    analytics,
    models,
    streaming,
    responses,
    games,
    players,
    plays,
    details,
)

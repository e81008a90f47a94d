"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    fetches,
    loads,
    models,
    payloads,
    places,
    quality,
    reports,
    steps,
    streams,
    upkeep,
    views,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    fetches,
    payloads,
    loads,
    streams,
    upkeep,
    reports,
    views,
    quality,
    climate,
    places,
    models,
    steps,
)


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }

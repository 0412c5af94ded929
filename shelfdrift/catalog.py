"""Registry of jobs and output folder maintenance commands, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfdrift.plans import (
    assortment,
    captures,
    history,
    learning,
    listings,
    live,
    pricing,
    quality,
    social,
    upkeep,
    weekly,
)

_JOB_MODULES = (
    weekly,
    captures,
    listings,
    history,
    quality,
    pricing,
    assortment,
    social,
    live,
    learning,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = _collect_public_functions(*_JOB_MODULES)
MAINTENANCE_JOBS = _collect_public_functions(upkeep)

"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagetide.plans import (
    audits,
    estimates,
    ingest,
    questions,
    reports,
    steps,
    storage,
    streams,
    trends,
)

_MODULES = (
    ingest,
    reports,
    questions,
    storage,
    streams,
    audits,
    trends,
    estimates,
    steps,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changewell.plans import (
    audits,
    content,
    ingestion,
    learning,
    live,
    people,
    reports,
    stages,
    tables,
    volumes,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    reports,
    tables,
    stages,
    audits,
    volumes,
    content,
    people,
    live,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

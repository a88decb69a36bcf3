"""Registry of the built-in analyses, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tamiz.queries import (
    catalogs,
    extracts,
    integrity,
    learning,
    logs,
    migration,
    profiles,
    reports,
    rows,
    runs,
    streams,
)

TOPICS = (
    runs,
    reports,
    catalogs,
    rows,
    profiles,
    integrity,
    migration,
    extracts,
    logs,
    streams,
    learning,
)


class Analysis(NamedTuple):
    """A built-in analysis and, if its result is exact, the equivalent DuckDB SQL."""

    run: Callable[..., DataFrame]
    sql: str | None


def analyses() -> dict[str, Analysis]:
    """Return each public function in the topic modules, paired with its `<NAME>_SQL` constant if defined."""
    return {
        name: Analysis(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

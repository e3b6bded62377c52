"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    audits,
    daily,
    hourly,
    ingest,
    learned,
    places,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (daily, ingest, stored, audits, hourly, places, streams, learned)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

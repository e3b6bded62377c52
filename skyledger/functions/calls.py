"""Status checks for API calls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def call_succeeded() -> Column:
    """Return whether `status` indicates a response without an HTTP error. Never null."""
    return F.col("status").isNotNull() & (F.col("status") < 400)

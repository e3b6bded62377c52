"""Storage and write operations for Parquet tables under a single root directory."""

from skyledger.lake.lake import Lake
from skyledger.lake.layout import (
    TableSpec,
    by_bucket,
    by_date,
    by_day,
    by_month,
    by_value,
    by_week,
)

__all__ = [
    "Lake",
    "TableSpec",
    "by_bucket",
    "by_date",
    "by_day",
    "by_month",
    "by_value",
    "by_week",
]

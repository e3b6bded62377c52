"""Validation of hourly measurements.

Pooled aggregations include every *present* value (not null or NaN), even if it is out of range. Hourly
series include only *usable* (in-range) values, which excludes sentinels such as -999 and 9999.9.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE_RANGE = (-90.0, 60.0)
AMOUNT_RANGE = (0.0, 9000.0)


@cache
def present(measure: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(F.col(measure), F.lit(None).cast("double"))


def is_plausible(measure: str) -> Column:
    """Return whether the value is in the physically plausible range; false for NaN and null for null."""
    return F.col(measure).between(
        *(TEMPERATURE_RANGE if measure == "temperature_2m" else AMOUNT_RANGE)
    )


@cache
def usable(measure: str) -> Column:
    """Replace NaN and out-of-range values with null."""
    return F.when(is_plausible(measure), F.col(measure))


def is_out_of_range(measure: str) -> Column:
    """Return whether the value is outside the plausible range; false for null and NaN."""
    return present(measure).isNotNull() & ~is_plausible(measure)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))

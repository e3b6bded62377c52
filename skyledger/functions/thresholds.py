"""Comparisons and rounding that tolerate floating-point error from summation order.

The low-order bits of a floating-point mean vary with partitioning, so a value within `TOLERANCE`
of a threshold is treated as equal to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

# Readings that differ by less than this are considered equal.
READING_TOLERANCE = 1e-6


def at_least(value: Column, threshold: float | Column) -> Column:
    """Return whether the value is greater than or equal to the threshold, within `TOLERANCE`."""
    return value >= threshold - TOLERANCE


def above(value: Column, threshold: float) -> Column:
    """Return whether the value exceeds the threshold by more than `TOLERANCE`."""
    return value > threshold + TOLERANCE


def below(value: Column, threshold: float) -> Column:
    """Return whether the value is below the threshold by more than `TOLERANCE`."""
    return value < threshold - TOLERANCE


def floor_with_tolerance(value: Column) -> Column:
    """Round down, treating a value within `TOLERANCE` of an integer as that integer."""
    return F.floor(value + TOLERANCE)


def zero_if_under(value: Column, threshold: float) -> Column:
    """Return the value, or 0 if its magnitude is below `threshold`."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round half to even at `decimals` places, treating values within `TOLERANCE` of a midpoint as ties."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest_half = F.rint(scaled * 2) / 2
    snapped = F.when(
        F.abs(scaled - nearest_half) <= TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
    return F.rint(snapped) / scale

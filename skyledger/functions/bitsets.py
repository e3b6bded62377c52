"""Bitmap helpers for exact distinct counts of days or hours without shuffling one row per value.

Group by `bitmap_bucket(n)` and aggregate with `bitmap_agg(n)`: 64 consecutive integers are packed into one
long before the shuffle, and the distinct count is the sum of `bit_count` over all buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_bucket(value: Column) -> Column:
    """Return the value's bucket index. Each bucket covers 64 consecutive integers."""
    return F.shiftright(value, 6)


def bitmap_agg(value: Column) -> Column:
    """Aggregate a bucket's values into a bitmap with one bit set per distinct value."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )
    )


def holds(bitmap: Column, value: Column) -> Column:
    """Return whether the value's bit is set in its bucket's bitmap, as built by `bitmap_agg`."""
    return F.getbit(bitmap, value.bitwiseAND(63).cast("int")) == 1

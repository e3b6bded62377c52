"""Time-range lookup of the stored events needed to process a micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import from_epoch_minutes, to_epoch_minutes
from skyledger.lake import Table
from skyledger.operators.joins import semi_join

# The bucket size divides a day evenly.
_BUCKET_MINUTES = 15


def read_within_time_range(
    table: Table,
    events: DataFrame,
    time_col: str,
    start_offset: int,
    end_offset: int,
    join_keys: Sequence[str],
) -> DataFrame:
    """Read rows that match an event on `join_keys` and fall `start_offset` to `end_offset` minutes after its `time_col`.

    Both bounds are widened to 15-minute bucket boundaries, which turns the range join into an equi-join.
    """
    epoch_minute = to_epoch_minutes(F.col(time_col))
    bucket_range = F.sequence(
        *(
            F.floor((epoch_minute + offset) / _BUCKET_MINUTES)
            for offset in (start_offset, end_offset)
        )
    )
    buckets = events.select(*join_keys, F.explode(bucket_range).alias("slot"))
    candidates = table.read_partitions_of(
        buckets.select(
            from_epoch_minutes(F.col("slot") * _BUCKET_MINUTES).alias(time_col)
        )
    )
    return semi_join(
        candidates.withColumn("slot", F.floor(epoch_minute / _BUCKET_MINUTES)), buckets
    ).select(*candidates.columns)

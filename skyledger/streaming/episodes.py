"""Streaming detection of sustained high PM2.5 episodes in each air quality forecast."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import format_date, from_hour_number
from skyledger.lake import Lake, tables
from skyledger.operators.grouping import with_run_id
from skyledger.operators.settling import filter_usable_hours
from skyledger.schemas import DOUBLE, HOURLY_AIR, LONG, SNAPSHOT_KEY, TEXT, columns
from skyledger.scratch import cached
from skyledger.streaming.runner import CATCH_UP, Pace, read_landing, start_stream

# PM2.5 threshold, in μg/m³, at which the simplified AQI triggers a high alert.
POLLUTED_FROM = 18.75

# Target hourly rows per merge task. The partition count scales with batch size so each partition fits in memory.
HOURS_PER_TASK = 300_000

# Intervals in epoch hours. Short ones are kept too, because a late row may connect two of them into an episode.
POLLUTED_RUNS = tables.snapshot_table(
    "silver",
    "polluted_runs",
    columns(city=TEXT, date_retrieved=TEXT, first=LONG, last=LONG, peak_pm2_5=DOUBLE),
)


def start_pollution_episodes(
    lake: Lake, air_quality_folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start the stream that maintains the table read by `read_pollution_episodes`."""
    hourly = filter_usable_hours(
        read_landing(lake, air_quality_folder, HOURLY_AIR, pace), ["pm2_5"]
    )
    polluted = hourly.filter(F.col("pm2_5") >= POLLUTED_FROM)
    return start_stream(
        lake,
        "pollution_episodes",
        polluted,
        partial(_merge_episodes, lake),
        [POLLUTED_RUNS],
        pace,
    )


def read_pollution_episodes(lake: Lake, min_hours: int = 3) -> DataFrame:
    """Return each snapshot's intervals of at least `min_hours` consecutive polluted hours."""
    intervals = lake.table(POLLUTED_RUNS).read_or_empty()
    return intervals.select(
        "city",
        "date_retrieved",
        from_hour_number(F.col("first")).alias("first_hour"),
        from_hour_number(F.col("last")).alias("last_hour"),
        (F.col("last") - F.col("first") + 1).alias("hour_count"),
        "peak_pm2_5",
    ).filter(F.col("hour_count") >= min_hours)


def _merge_episodes(lake: Lake, polluted: DataFrame, _: int) -> None:
    """Merge polluted hours into their snapshots' existing intervals. The merge is idempotent."""
    table = lake.table(POLLUTED_RUNS)
    hourly_intervals = polluted.groupBy(
        "city",
        format_date(F.col("retrieved")).alias("date_retrieved"),
        F.col("hour").alias("first"),
        F.col("hour").alias("last"),
    ).agg(F.max("pm2_5").alias("peak_pm2_5"))
    with cached(hourly_intervals) as incoming:
        existing = table.read_matching(incoming.select(*SNAPSHOT_KEY).distinct())
        num_tasks = max(
            math.ceil(incoming.count() / HOURS_PER_TASK),
            lake.spark.sparkContext.defaultParallelism,
        )
        table.replace(
            _merge_intervals(
                incoming.unionByName(existing).repartition(num_tasks, *SNAPSHOT_KEY)
            ),
            SNAPSHOT_KEY,
        )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals within each snapshot."""
    window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_run_id(intervals, window, F.col("first") <= previous_max_end + 1)
        .groupBy(*SNAPSHOT_KEY, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
        )
        .drop("run")
    )

"""Streaming feed health metrics: call, failure and throttle counts over a one-hour window sliding every 15 minutes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.lake import Lake, TableSpec, by_date, by_month
from skyledger.operators.joins import semi_join
from skyledger.operators.monitoring import (
    HEALTH_WINDOW_MINUTES,
    sliding_health,
    with_health_windows,
)
from skyledger.schemas import DOUBLE, INT, LONG, RESPONSES, TEXT, TIMESTAMP, columns
from skyledger.scratch import cached
from skyledger.streaming.nearby import read_within_time_range
from skyledger.streaming.runner import CATCH_UP, Pace, read_landing, start_stream

FEED_HEALTH = TableSpec(
    "gold",
    "feed_health",
    columns(
        feed=TEXT,
        window_start=TIMESTAMP,
        calls=LONG,
        failures=LONG,
        throttled=LONG,
        failure_rate=DOUBLE,
    ),
    key=["feed", "window_start"],
    partition_by=[by_month("window_start")],
)

# A response can be redelivered at any time, so its ID must be retained indefinitely. A state store would grow
# unbounded, whereas with this table a micro-batch reads only the date partitions it affects.
SEEN_RESPONSES = TableSpec(
    "state",
    "seen_responses",
    columns(response_id=LONG, feed=TEXT, fetched_at=TIMESTAMP, status=INT),
    partition_by=[by_date("fetched_at")],
)


def start_feed_health(
    lake: Lake, responses_folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start the stream that maintains `FEED_HEALTH`. Each response is counted once, even if late or redelivered."""
    responses = read_landing(lake, responses_folder, RESPONSES, pace).select(
        *SEEN_RESPONSES.columns
    )
    output_tables = [SEEN_RESPONSES, FEED_HEALTH]
    return start_stream(
        lake,
        "feed_health",
        responses,
        partial(_recompute_window_counts, lake),
        output_tables,
        pace,
    )


def _recompute_window_counts(lake: Lake, batch: DataFrame, _: int) -> None:
    """Append the batch and recompute the affected windows. Counts are deduplicated by ID, so replays are safe."""
    seen_table = lake.table(SEEN_RESPONSES)
    with cached(batch.distinct()) as new_responses:
        seen_table.append(new_responses)
        nearby_responses = read_within_time_range(
            seen_table,
            new_responses,
            "fetched_at",
            -HEALTH_WINDOW_MINUTES,
            HEALTH_WINDOW_MINUTES,
            ["feed"],
        )
        affected_windows = with_health_windows(new_responses).select(*FEED_HEALTH.key)
        lake.table(FEED_HEALTH).upsert(
            semi_join(sliding_health(nearby_responses), affected_windows)
        )

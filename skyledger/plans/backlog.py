"""Resumable, checkpointed backfill of a large backlog of responses."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_date
from skyledger.lake import Lake, TableSpec
from skyledger.parallel import run_concurrently
from skyledger.plans.bronze import (
    filter_by_feeds,
    set_aside_unloadable,
    store_snapshots,
)
from skyledger.schemas import LONG, TEXT, columns
from skyledger.scratch import cached
from skyledger.sources.feeds import STANDARD_FEEDS, Feed
from skyledger.sources.payloads import check_responses

PROGRESS_KEY = ["feed", "date_retrieved"]

LOAD_PROGRESS = TableSpec(
    "state",
    "load_progress",
    columns(
        feed=TEXT,
        date_retrieved=TEXT,
        snapshots=LONG,
        responses_used=LONG,
        row_count=LONG,
    ),
    key=PROGRESS_KEY,
)


class LoadStopped(Exception):
    """Raised when a load is stopped on request. Rerun the load to resume it."""


def load_backlog(
    lake: Lake,
    responses: DataFrame,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    days_per_step: int = 31,
    should_stop: Callable[[Feed], bool] = lambda feed: False,
) -> DataFrame:
    """Load every feed and retrieval date missing from the progress table, and return the updated table.

    Progress is recorded only after the rows are written, and a reload replaces those rows, so an interruption
    never loses or duplicates data. `should_stop` is checked between the data write and the progress write.
    """
    progress = lake.table(LOAD_PROGRESS)
    progress_lock = threading.Lock()

    def load_feed(checked: DataFrame, feed: Feed) -> None:
        written_rows = store_snapshots(lake, checked, feed).rows_written()
        if should_stop(feed):
            raise LoadStopped(f"stopped before recording {feed.name}")
        with progress_lock:
            progress.append(_build_progress_records(written_rows, feed))

    pending = (
        filter_by_feeds(responses, feeds)
        .withColumn("date_retrieved", format_date(F.col("fetched_at")))
        .join(progress.read_or_empty(), PROGRESS_KEY, "left_anti")
    )
    pending_keys = pending.select(*PROGRESS_KEY).distinct().collect()
    days = sorted({key.date_retrieved for key in pending_keys})
    feeds = [
        feed for feed in feeds if any(key.feed == feed.name for key in pending_keys)
    ]
    for offset in range(0, len(days), days_per_step):
        batch = pending.filter(
            F.col("date_retrieved").isin(days[offset : offset + days_per_step])
        )
        with cached(check_responses(batch, feeds)) as checked:
            set_aside_unloadable(lake, checked)
            run_concurrently(
                lake.spark, [partial(load_feed, checked, feed) for feed in feeds]
            )
    return progress.read_or_empty()


def _build_progress_records(written_rows: DataFrame, feed: Feed) -> DataFrame:
    # One response is stored per city, requested point and retrieval date.
    rows_per_response = written_rows.groupBy(
        "date_retrieved", "city", feed.point_column
    ).count()
    return rows_per_response.groupBy(
        F.lit(feed.name).alias("feed"), "date_retrieved"
    ).agg(
        F.count_distinct("city").alias("snapshots"),
        F.count("*").alias("responses_used"),
        F.sum("count").alias("row_count"),
    )

"""Streaming ingestion of API responses into bronze, handling retries, redelivery and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.lake import Lake, Table, TableSpec, by_day
from skyledger.lake.tables import REJECTED_RESPONSES
from skyledger.operators.grouping import keep_greatest
from skyledger.parallel import run_concurrently
from skyledger.plans.bronze import filter_by_feeds, set_aside_unloadable
from skyledger.schemas import (
    DOUBLE,
    LONG,
    RESPONSES,
    SNAPSHOT_KEY,
    TEXT,
    TIMESTAMP,
    columns,
)
from skyledger.scratch import cached
from skyledger.sources.feeds import STANDARD_FEEDS, Feed
from skyledger.sources.payloads import (
    ANSWER_KEY,
    ANSWER_ORDER,
    OK,
    check_responses,
    get_latest_responses,
)
from skyledger.streaming.runner import CATCH_UP, Pace, read_landing, start_stream

# Tracks the response currently loaded for each feed, city, requested coordinates and retrieval date.
LOADED_RESPONSES = TableSpec(
    "state",
    "loaded_answers",
    columns(
        feed=TEXT,
        city=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        date_retrieved=TEXT,
        fetched_at=TIMESTAMP,
        response_id=LONG,
        row_count=LONG,
    ),
    key=["feed", *ANSWER_KEY],
    partition_by=[by_day("date_retrieved")],
    by_city=True,
)


def start_bronze_load(
    lake: Lake,
    responses_folder: str,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start streaming the latest valid response per feed, city, requested coordinates and day into bronze."""
    responses = filter_by_feeds(
        read_landing(lake, responses_folder, RESPONSES, pace), feeds
    )
    target_tables = [
        *(feed.table for feed in feeds),
        REJECTED_RESPONSES,
        LOADED_RESPONSES,
    ]
    return start_stream(
        lake,
        "bronze_load",
        responses,
        partial(_merge_responses, lake, feeds),
        target_tables,
        pace,
    )


def _merge_responses(
    lake: Lake, feeds: Sequence[Feed], responses: DataFrame, _: int
) -> None:
    """Replace the bronze rows of each snapshot and requested point that has a newer response.

    `LOADED_RESPONSES` is written last. Until then the same responses still count as new, so a partially
    written batch is simply rewritten on retry.
    """
    state = lake.table(LOADED_RESPONSES)
    with cached(check_responses(responses, feeds)) as validated, cached(
        _get_newer_responses(validated, state)
    ) as updates:

        def write_feed(feed: Feed) -> None:
            latest = get_latest_responses(
                validated.join(updates, "response_id", "left_semi"), feed
            )
            lake.table(feed.table).replace(
                latest, [*SNAPSHOT_KEY, feed.point_column], unnest=feed.to_rows
            )

        write_tasks = [partial(write_feed, feed) for feed in feeds]
        run_concurrently(
            lake.spark, [*write_tasks, partial(set_aside_unloadable, lake, validated)]
        )
        state.upsert(updates)


def _get_newer_responses(validated: DataFrame, state: Table) -> DataFrame:
    """Return the latest valid response per key, unless the same or a newer response is already loaded."""
    incoming = validated.filter(F.col("verdict") == OK).select(
        *LOADED_RESPONSES.columns
    )
    candidates = incoming.withColumn("is_loaded", F.lit(False)).unionByName(
        state.read_matching(incoming.select(*LOADED_RESPONSES.key)).withColumn(
            "is_loaded", F.lit(True)
        )
    )
    latest = keep_greatest(
        candidates, LOADED_RESPONSES.key, [*ANSWER_ORDER, "is_loaded"]
    )
    return latest.filter(~F.col("is_loaded")).drop("is_loaded")

"""Load API responses into the bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake, WriteResult
from skyledger.lake.tables import REJECTED_RESPONSES
from skyledger.parallel import run_concurrently
from skyledger.plans.extract import resolve_and_quarantine_requests, fetch_feeds
from skyledger.schemas import SNAPSHOT_KEY
from skyledger.scratch import cached
from skyledger.sources.calls import Transport
from skyledger.sources.feeds import STANDARD_FEEDS, Feed
from skyledger.sources.payloads import (
    OK,
    check_responses,
    get_latest_responses,
    unloadable,
)
from skyledger.sources.run_requests import filter_accepted


def load_bronze(
    lake: Lake,
    requests: DataFrame,
    catalogue: DataFrame,
    response_source: DataFrame | Transport,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> dict[str, WriteResult]:
    """Run the extraction job: validate the requests, get their responses, and overwrite their snapshots.

    `response_source` is a response log or a transport that fetches the responses. Rejected requests and invalid
    responses are quarantined without blocking the rest of the load. Returns the write result for each feed.
    """
    resolved = resolve_and_quarantine_requests(lake, requests, catalogue)
    responses = (
        response_source
        if isinstance(response_source, DataFrame)
        else fetch_feeds(lake, resolved, response_source, feeds)
    )
    return load_responses(
        lake,
        responses.join(filter_accepted(resolved), "request_id", "left_semi"),
        feeds,
    )


def load_responses(
    lake: Lake, responses: DataFrame, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> dict[str, WriteResult]:
    """Load the responses for `feeds`, overwriting only the snapshots that receive new rows."""
    with cached(check_responses(filter_by_feeds(responses, feeds), feeds)) as checked:
        writes = [partial(store_snapshots, lake, checked, feed) for feed in feeds]
        *results, _ = run_concurrently(
            lake.spark, [*writes, partial(set_aside_unloadable, lake, checked)]
        )
    return {feed.name: result for feed, result in zip(feeds, results, strict=True)}


def filter_by_feeds(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the responses that belong to the given feeds."""
    return responses.filter(F.col("feed").isin([feed.name for feed in feeds]))


def set_aside_unloadable(lake: Lake, checked: DataFrame) -> WriteResult:
    """Quarantine the responses that failed validation, deduplicating repeated deliveries."""
    return lake.table(REJECTED_RESPONSES).insert_new(unloadable(checked))


def store_snapshots(
    lake: Lake, checked: DataFrame, feed: Feed, on: Sequence[str] = SNAPSHOT_KEY
) -> WriteResult:
    """Write the feed's response rows, replacing stored rows with the same `on` key (the snapshot key by default)."""
    (row_count,) = (
        filter_by_feeds(checked, [feed])
        .filter(F.col("verdict") == OK)
        .agg(F.sum("row_count"))
        .first()
    )
    return lake.table(feed.table).replace(
        get_latest_responses(checked, feed),
        on,
        unnest=feed.to_rows,
        row_count=row_count,
    )

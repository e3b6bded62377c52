"""Bronze ingestion from run requests and raw API responses, and service monitoring based on the response log."""

from __future__ import annotations

import logging
import os
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.lake import Lake
from skyledger.lake.tables import LANDED_RESPONSES, REJECTED_RESPONSES
from skyledger.literals import create_small_df
from skyledger.operators import monitoring
from skyledger.operators.selection import with_flat_coordinates
from skyledger.plans import backlog, bronze, extract, recovery
from skyledger.queries.workspace import create_scratch_lake
from skyledger.schemas import RESPONSES
from skyledger.scratch import materialize
from skyledger.sources import feeds, web
from skyledger.sources.calls import (
    ATTEMPT_ORDER,
    CALL_KEY,
    build_call_report,
    count_outcomes_by_day,
    plan_calls,
    replay_transport,
    retrying_replay_transport,
)
from skyledger.sources.datasets import read_dataset
from skyledger.sources.payloads import check_responses
from skyledger.sources.run_requests import resolve_requests

logger = logging.getLogger(__name__)

ROOT_VARIABLE = "SKYLEDGER_ROOT"

# Maps hourly variables renamed by upstream services to their table column names.
RENAMED_VARIABLES = {"wind_speed_10m": "windspeed_10m", "pm25": "pm2_5"}

# Example custom feed: users only need to declare a feed to ingest it.
POLLEN = feeds.hourly_feed("pollen", ["grass_pollen", "birch_pollen"])
ALL_FEEDS = (*feeds.STANDARD_FEEDS, POLLEN)


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's coordinates, archive date range and acceptance status."""
    return resolve_requests(*_read_request_inputs(spark, data_dir)).drop("requested_at")


def fetch_planned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each accepted request's four API calls from the response log and report their outcomes.

    This runs the full fetch job offline, as in a dry run or a backfill.
    """
    lake = create_scratch_lake(spark)
    transport = replay_transport(read_dataset(spark, data_dir, "responses"))
    calls_df = plan_calls(
        extract.resolve_and_quarantine_requests(
            lake, *_read_request_inputs(spark, data_dir)
        )
    )
    return build_call_report(calls_df, extract.fetch_calls(lake, calls_df, transport))


def fetch_live_feeds(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    connect: extract.TransportFactory = web.HttpTransport,
) -> DataFrame:
    """Call the live APIs for each accepted request, land the responses under `root`, and report each call's outcome.

    `root` defaults to the `SKYLEDGER_ROOT` environment variable. If neither is set, every call is `skipped` to avoid
    spending API quota on responses that cannot be stored. Without station credentials, only station calls are skipped.
    """
    inputs = _read_request_inputs(spark, data_dir)
    if root := root or os.environ.get(ROOT_VARIABLE):
        return extract.fetch_and_land(
            Lake(spark, root),
            *inputs,
            web.StationCredentials.from_environment(),
            connect,
        )
    logger.warning(
        "no service is called: set %s to the lake that is to keep the answers",
        ROOT_VARIABLE,
    )
    return build_call_report(
        plan_calls(resolve_requests(*inputs)),
        create_small_df(spark, [], RESPONSES),
        skipped=True,
    )


def fetch_and_land_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts landed by two runs of the fetch job, replayed from the response log.

    The first run has no station credentials and is interrupted after its first batch, then restarted. The second run
    has credentials and makes the pending calls.
    """
    lake = create_scratch_lake(spark)
    inputs = _read_request_inputs(spark, data_dir)
    landing_table = lake.table(LANDED_RESPONSES)
    replay = retrying_replay_transport(read_dataset(spark, data_dir, "responses"))

    def replay_first_batch_only(calls_df: DataFrame) -> DataFrame:
        if landing_table.exists():
            raise backlog.LoadStopped
        return replay(calls_df)

    with suppress(backlog.LoadStopped):
        extract.fetch_and_land(
            lake, *inputs, None, lambda _: replay_first_batch_only, run_number=1
        )
    for run_number, credentials in enumerate(
        [None, web.StationCredentials("replay.invalid", "unused")], start=1
    ):
        extract.fetch_and_land(
            lake, *inputs, credentials, lambda _: replay, run_number=run_number
        )
    attempt = (
        F.row_number()
        .over(Window.partitionBy(*CALL_KEY).orderBy(*ATTEMPT_ORDER))
        .alias("attempt")
    )
    columns = (
        "city",
        "latitude",
        "longitude",
        "run_number",
        "status",
        F.sha2("body", 256).alias("body_sha256"),
    )
    return landing_table.read_or_empty().select(*CALL_KEY, attempt, *columns)


def recover_quarantined_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined hourly responses with the `RENAMED_VARIABLES` mapping and report each outcome."""
    lake = create_scratch_lake(spark)
    responses_df = read_dataset(spark, data_dir, "responses")
    bronze.load_responses(lake, responses_df, feeds.HOURLY_FEEDS)
    outcomes_df = recovery.reprocess_quarantined_responses(
        lake, responses_df, RENAMED_VARIABLES
    )
    return recovery.with_stored_totals(
        lake, outcomes_df, list(RENAMED_VARIABLES.values())
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw response and quarantine those that cannot be loaded."""
    validated_df = check_responses(
        read_dataset(spark, data_dir, "responses"), ALL_FEEDS
    )
    results_df = materialize(
        validated_df.select(*REJECTED_RESPONSES.columns), "verdicts"
    )
    bronze.set_aside_unloadable(create_scratch_lake(spark), results_df)
    return results_df.select("response_id", "feed", "verdict").distinct()


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forecast responses and return the bronze rows.

    As with every feed, only the latest valid response per city, requested coordinates and day is stored.
    """
    return _load_feed(spark, data_dir, feeds.FORECAST)


def load_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical weather responses and return the bronze rows."""
    return _load_feed(spark, data_dir, feeds.HISTORICAL)


def load_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load air quality responses and return the bronze rows."""
    return _load_feed(spark, data_dir, feeds.AIR_QUALITY)


def load_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nearest-station responses and return the bronze rows."""
    return _load_feed(spark, data_dir, feeds.NEAREST_STATIONS)


def load_custom_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user-defined pollen feed and return the bronze rows."""
    return _load_feed(spark, data_dir, POLLEN)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backlog load after one feed is written but before it is checkpointed, then resume it.

    The returned progress record must match that of an uninterrupted load.
    """
    lake = create_scratch_lake(spark)
    responses_df = read_dataset(spark, data_dir, "responses")
    with suppress(backlog.LoadStopped):
        backlog.load_backlog(
            lake, responses_df, should_stop=lambda feed: feed is feeds.NEAREST_STATIONS
        )
    return backlog.load_backlog(lake, responses_df)


def daily_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, unanswered, failed, unloadable and delivered calls per day and feed."""
    validated_df = check_responses(
        read_dataset(spark, data_dir, "responses"), feeds.STANDARD_FEEDS
    )
    return count_outcomes_by_day(
        resolve_requests(*_read_request_inputs(spark, data_dir)), validated_df
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly variables that a service added, dropped or renamed.

    A renamed variable causes every response to be quarantined. This report shows the cause and when it began.
    """
    return monitoring.detect_schema_drift(
        read_dataset(spark, data_dir, "responses"), ALL_FEEDS
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which most calls to a service failed."""
    return monitoring.detect_outages(read_dataset(spark, data_dir, "responses"))


def _read_request_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "run_requests"), read_dataset(
        spark, data_dir, "locations"
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    lake = create_scratch_lake(spark)
    bronze.load_responses(lake, read_dataset(spark, data_dir, "responses"), [feed])
    return with_flat_coordinates(lake.table(feed.table).read())

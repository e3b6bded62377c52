"""CLI command handlers. Each returns a DataFrame to display, and its docstring is used as the help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.lake import Lake, TableSpec, tables
from skyledger.literals import create_small_df
from skyledger.operators import profiling, reports
from skyledger.plans import daily_run, derived, incremental, maintenance
from skyledger.plans.bronze import load_bronze
from skyledger.plans.recovery import reprocess_quarantined_responses
from skyledger.plans.repair import repair_layers
from skyledger.queries.index import all_queries
from skyledger.queries.workspace import create_scratch_lake
from skyledger.sources import web
from skyledger.sources.calls import Transport
from skyledger.sources.catalogue import DEFAULT_CITIES, built_in_catalogue
from skyledger.sources.feeds import STANDARD_FEEDS
from skyledger.sources.run_requests import build_requests
from skyledger.streaming.bronze import LOADED_RESPONSES, start_bronze_load
from skyledger.streaming.current_forecast import FORECAST_HOURS, start_current_forecast
from skyledger.streaming.episodes import POLLUTED_RUNS, start_pollution_episodes
from skyledger.streaming.feed_health import FEED_HEALTH, start_feed_health
from skyledger.streaming.overdue_calls import CALL_STATUS, start_call_watch
from skyledger.streaming.rollups import (
    FORECAST_CELLS,
    start_scored_forecast,
    start_weather_summary,
)
from skyledger.streaming.runner import Pace

logger = logging.getLogger(__name__)

FEEDS = {feed.name: feed for feed in STANDARD_FEEDS}

# Maps each report name to its source table and builder function.
REPORTS = {
    "alerts": (tables.FORECAST_COMBINED, reports.alert_day_list),
    "allergies": (tables.FORECAST_COMBINED, reports.allergy_day_list),
    "best-days": (tables.FORECAST_COMBINED, reports.best_days),
    "cities": (tables.FORECAST_COMBINED, reports.compare_cities),
    "labels": (tables.FORECAST_COMBINED, reports.count_labels),
    "areas": (tables.FORECAST_COMBINED, reports.area_rollup),
    "scores": (
        tables.FORECAST_COMBINED,
        partial(profiling.describe, measures=["outdoor_score"]),
    ),
    "air": (
        tables.AIR_QUALITY_DAILY,
        partial(profiling.describe, measures=["aqi_simplified"]),
    ),
    "mornings": (tables.HOURLY_HISTORICAL_ANALYSIS, reports.hours_of_profile),
}


class StreamJob(NamedTuple):
    """A streaming job with its input landing directories and output tables."""

    start: Callable[..., StreamingQuery]
    reads: Sequence[str]
    writes: Sequence[TableSpec]
    needs_catalogue: bool = False


STREAMS = {
    "bronze": StreamJob(start_bronze_load, ["responses"], tables.BRONZE),
    "summary": StreamJob(start_weather_summary, ["historical"], [tables.SUMMARY_CELLS]),
    "gold": StreamJob(
        start_scored_forecast, ["forecast", "air_quality"], [tables.FORECAST_COMBINED]
    ),
    "current-forecast": StreamJob(
        start_current_forecast, ["forecast"], [FORECAST_HOURS]
    ),
    "pollution": StreamJob(start_pollution_episodes, ["air_quality"], [POLLUTED_RUNS]),
    "health": StreamJob(start_feed_health, ["responses"], [FEED_HEALTH]),
    "overdue": StreamJob(
        start_call_watch,
        ["run_requests", "responses"],
        [CALL_STATUS],
        needs_catalogue=True,
    ),
}


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the bronze, silver and gold stages."""
    lake = _open_lake(spark, options)
    daily_run.run_stages(lake, *_load_extraction_inputs(spark, options))
    return daily_run.compute_table_sizes(
        lake, [*tables.SILVER, tables.FORECAST_COMBINED, *tables.REJECTED]
    )


def bronze(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch the four feeds and overwrite their snapshots in bronze."""
    return daily_run.compute_batch_sizes(
        load_bronze(
            _open_lake(spark, options), *_load_extraction_inputs(spark, options)
        ).values()
    )


def silver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Aggregate bronze data into the four silver tables."""
    lake = _open_lake(spark, options)
    derived.refresh_silver(lake, options.cities)
    return daily_run.compute_table_sizes(lake, tables.SILVER)


def gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the silver forecasts into the gold table."""
    lake = _open_lake(spark, options)
    derived.refresh_gold(lake, options.cities)
    return daily_run.compute_table_sizes(lake, [tables.FORECAST_COMBINED])


def catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally refresh silver and gold, recomputing only the cities and days that changed."""
    return daily_run.compute_batch_sizes(
        incremental.refresh_layers_incrementally(_open_lake(spark, options))
    )


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job that updates tables as Parquet files arrive."""
    lake = _open_lake(spark, options)
    job = STREAMS[options.job]
    input_dirs = [f"{options.landing}/{name}" for name in job.reads]
    catalogue_args = [_load_catalogue(spark, options)] if job.needs_catalogue else []
    job.start(
        lake, *input_dirs, *catalogue_args, pace=Pace(options.every)
    ).awaitTermination()
    return daily_run.compute_table_sizes(lake, job.writes)


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build a report from the stored tables."""
    spec, build_report = REPORTS[options.report]
    return build_report(
        _open_lake(spark, options).read(spec.layer, spec.name, options.cities)
    )


def list_tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows, cities and columns of the nine core tables."""
    return daily_run.compute_table_sizes(_open_lake(spark, options))


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a stored table, in key order if it has a key."""
    lake = _open_lake(spark, options)
    df = lake.read(options.layer, options.table, options.cities)
    key_columns = lake.open(options.layer, options.table).spec.key
    return df.orderBy(*key_columns) if key_columns else df


def attach(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a table from existing Parquet data, without copying or modifying that data."""
    return (
        _open_lake(spark, options)
        .open(options.layer, options.table)
        .attach(options.path)
        .read()
    )


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact partitions fragmented by many small writes."""
    lake = _open_lake(spark, options)
    write_result = lake.open(options.layer, options.table).compact()
    return daily_run.compute_table_sizes(lake, [write_result.table.spec])


def unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a table's superseded directories."""
    unused_dirs = (
        _open_lake(spark, options).open(options.layer, options.table).unused_folders()
    )
    return create_small_df(
        spark,
        [(directory,) for directory in unused_dirs],
        schemas.columns(folder=schemas.TEXT),
    )


def regroup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Partition a new or existing lake by city group, so that each write rewrites only the affected groups."""
    lake = _open_lake(spark, options)
    maintenance.regroup(lake, options.city_groups)
    return daily_run.compute_table_sizes(lake)


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find and repair silver and gold rows that are inconsistent with bronze."""
    return repair_layers(_open_lake(spark, options), options.dry_run)


def recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load quarantined responses that pass validation after mapping renamed variables."""
    lake = _open_lake(spark, options)
    responses_df = (
        spark.read.parquet(options.responses)
        if options.responses
        else lake.table(tables.LANDED_RESPONSES).read()
    )
    return (
        reprocess_quarantined_responses(lake, responses_df, dict(options.renamed))
        .groupBy("feed", "verdict", "effect")
        .count()
    )


def archive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Move a feed's old snapshots from bronze to the archive."""
    lake = _open_lake(spark, options)
    spec = FEEDS[options.feed].table
    maintenance.archive_snapshots(lake, spec, options.live_days)
    return daily_run.compute_table_sizes(lake, [spec, tables.ARCHIVES[spec.name]])


def probe(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch one feed for one point into a scratch lake, and profile its rows or show why there are none."""
    lake = create_scratch_lake(spark)
    feed = FEEDS[options.feed]
    point = options.latitude, options.longitude
    request_df = build_requests(
        spark, ["probe"], _utc_now(), options.lookback_days, point=point
    )
    load_bronze(lake, request_df, built_in_catalogue(spark), _live_transport(), [feed])
    bronze_df = lake.table(feed.table).read()
    if bronze_df.isEmpty():
        for spec in tables.REJECTED:
            if not (rejected_df := lake.table(spec).read()).isEmpty():
                return rejected_df
    return profiling.profile_columns(bronze_df)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a lake or a directory of Parquet extracts."""
    return all_queries()[options.query](spark, options.data_dir)


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    streaming_specs = [spec for job in STREAMS.values() for spec in job.writes]
    return Lake(
        spark, options.root, [*streaming_specs, LOADED_RESPONSES, FORECAST_CELLS]
    )


def _load_extraction_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame | Transport]:
    if options.requests:
        requests_df = spark.read.schema(schemas.RUN_REQUESTS).parquet(options.requests)
    else:
        cities = options.cities or DEFAULT_CITIES
        requested_at = options.requested_at or _utc_now()
        requests_df = build_requests(
            spark, cities, requested_at, options.lookback_days, options.end_date
        )
    if options.responses:
        response_source = spark.read.schema(schemas.RESPONSES).parquet(
            options.responses
        )
    else:
        response_source = _live_transport(
            parallel_calls=options.parallel_calls,
            calls_per_second=options.calls_per_second,
        )
    return requests_df, _load_catalogue(spark, options), response_source


def _load_catalogue(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.catalogue:
        return spark.read.schema(schemas.LOCATIONS).parquet(options.catalogue)
    return built_in_catalogue(spark)


def _live_transport(**limits: float) -> Transport:
    credentials = web.StationCredentials.from_environment()
    if credentials is None:
        logger.warning(
            "stations are not fetched: set %s and %s",
            web.HOST_ENV_VAR,
            web.API_KEY_ENV_VAR,
        )
    return web.HttpTransport(web.build_standard_endpoints(credentials), **limits)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)

"""Specs for the nine core tables and supporting tables such as landing, quarantine and archive.

Bronze is partitioned by retrieval date, because a run touches one date regardless of how many cities it covers.
Daily tables are partitioned by month. Large lakes also bucket both by city (see `Lake`). Rows are sorted by city
within files, since a partition per city would create millions of small files.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.lake.layout import TableSpec, by_day, by_month, by_week


def snapshot_table(layer: str, name: str, schema: StructType) -> TableSpec:
    """Define a table of daily snapshots, partitioned by retrieval date."""
    return TableSpec(
        layer,
        name,
        schema,
        partition_by=[by_day("date_retrieved")],
        sort_by=["city"],
        by_city=True,
    )


def daily_table(layer: str, name: str, schema: StructType) -> TableSpec:
    """Define a table keyed by date and city, partitioned by month."""
    return TableSpec(
        layer,
        name,
        schema,
        ["date", "city"],
        [by_month("date")],
        sort_by=["city", "date"],
        by_city=True,
    )


def cell_table(name: str, schema: StructType, *extra_key_cols: str) -> TableSpec:
    """Define a silver table that stores every grid cell for each date and city, not just the top-ranked one."""
    key_cols = ["date", "city", "geohash", *extra_key_cols]
    return TableSpec(
        "silver",
        name,
        schema,
        key_cols,
        [by_month("date")],
        sort_by=["city"],
        by_city=True,
    )


FORECAST = snapshot_table("bronze", "forecast", schemas.HOURLY_WEATHER)
HISTORICAL = snapshot_table("bronze", "historical", schemas.HOURLY_WEATHER)
AIR_QUALITY = snapshot_table("bronze", "air_quality", schemas.HOURLY_AIR)
NEAREST_STATIONS = snapshot_table("bronze", "nearest_stations", schemas.STATIONS)

WEATHER_SUMMARY = daily_table("silver", "weather_summary", schemas.DAILY_WEATHER)
WEATHER_FORECAST = daily_table("silver", "weather_forecast", schemas.DAILY_WEATHER)
AIR_QUALITY_DAILY = daily_table("silver", "air_quality_daily", schemas.DAILY_AIR)
HOURLY_HISTORICAL_ANALYSIS = TableSpec(
    "silver",
    "hourly_historical_analysis",
    schemas.HOUR_PROFILE,
    key=["hour", "city"],
    sort_by=["city", "hour"],
    by_city=True,
)

FORECAST_COMBINED = daily_table("gold", "forecast_combined", schemas.SCORED_FORECAST)

HOURLY_BRONZE = (FORECAST, HISTORICAL, AIR_QUALITY)
BRONZE = (*HOURLY_BRONZE, NEAREST_STATIONS)
SILVER = (
    WEATHER_SUMMARY,
    WEATHER_FORECAST,
    AIR_QUALITY_DAILY,
    HOURLY_HISTORICAL_ANALYSIS,
)
CORE = (*BRONZE, *SILVER, FORECAST_COMBINED)

SUMMARY_CELLS = cell_table("weather_summary_cells", schemas.DAILY_WEATHER)

# Responses are written by the tasks that fetch them. With a shuffle in between, losing an executor would repeat its
# API calls.
LANDED_RESPONSES = TableSpec(
    "landing",
    "responses",
    schemas.extend_schema(schemas.RESPONSES, run_number=schemas.INT),
    partition_by=[by_week("fetched_at")],
    sort_by=["request_id"],
    rebalance=False,
)
REJECTED_REQUESTS = TableSpec(
    "quarantine", "requests", schemas.RESOLVED_REQUESTS, key=["request_id"]
)
REJECTED_RESPONSES = TableSpec(
    "quarantine",
    "responses",
    schemas.extend_schema(schemas.RESPONSES, verdict=schemas.TEXT),
    key=["response_id", "fetched_at"],
    partition_by=[by_month("fetched_at")],
)
REJECTED = (REJECTED_REQUESTS, REJECTED_RESPONSES)


def _quarantine_table(name: str, bronze_spec: TableSpec) -> TableSpec:
    schema = schemas.extend_schema(bronze_spec.schema, reason=schemas.TEXT)
    return TableSpec(
        "quarantine", name, schema, partition_by=[by_month("date_retrieved")]
    )


def _archive_table(bronze_spec: TableSpec) -> TableSpec:
    return dataclasses.replace(
        bronze_spec,
        layer="archive",
        partition_by=[by_month("date_retrieved")],
        by_city=False,
    )


# Keyed by hourly table name: rows the rollups cannot assign to a group, and the invalid and valid outputs of a full
# validation.
UNPLACED_HOURS = {
    spec.name: _quarantine_table(f"{spec.name}_unplaced", spec)
    for spec in HOURLY_BRONZE
}
FAULTY_HOURS = {spec.name: _quarantine_table(spec.name, spec) for spec in HOURLY_BRONZE}
CLEAN_HOURS = {
    spec.name: dataclasses.replace(spec, layer="clean", rebalance=False)
    for spec in HOURLY_BRONZE
}

ARCHIVES = {spec.name: _archive_table(spec) for spec in BRONZE}

BUILT_IN_TABLES = (
    *CORE,
    SUMMARY_CELLS,
    LANDED_RESPONSES,
    *REJECTED,
    *UNPLACED_HOURS.values(),
    *FAULTY_HOURS.values(),
    *CLEAN_HOURS.values(),
    *ARCHIVES.values(),
)

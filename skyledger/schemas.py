"""Explicit schemas for the inputs and the nine core tables. Schema inference is never used.

Timestamps are timezone-naive and represent GMT. `date` and `date_retrieved` are stored as `YYYY-MM-DD` strings, and
coordinate pairs as `[latitude, longitude]`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COORDINATE_PAIR = ArrayType(DOUBLE)

# Hourly variable names used by the APIs. Units: °C, mm and km/h for weather; μg/m³ for air quality.
WEATHER_MEASURES = ("temperature_2m", "precipitation", "windspeed_10m")
AIR_MEASURES = ("pm10", "pm2_5", "carbon_monoxide")

SNAPSHOT_KEY = ("date_retrieved", "city")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


def build_hourly_schema(measures: Sequence[str]) -> StructType:
    """Build the bronze schema for an hourly feed."""
    return columns(
        time=TEXT,
        **dict.fromkeys(measures, DOUBLE),
        station_coordinates=COORDINATE_PAIR,
        requested_coordinates=COORDINATE_PAIR,
        date_retrieved=TEXT,
        city=TEXT,
    )


def get_measure_columns(schema: StructType) -> list[str]:
    """Return the measure column names of an hourly bronze table."""
    return [field.name for field in schema if field.dataType == DOUBLE]


LOCATIONS = columns(city=TEXT, latitude=DOUBLE, longitude=DOUBLE)

RUN_REQUESTS = columns(
    request_id=LONG,
    requested_at=TIMESTAMP,
    city=TEXT,
    lookback_window_days=INT,
    end_date=DATE,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

RESOLVED_REQUESTS = columns(
    request_id=LONG,
    requested_at=TIMESTAMP,
    city=TEXT,
    lookup_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    verdict=TEXT,
)

RESPONSES = columns(
    response_id=LONG,
    request_id=LONG,
    feed=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)

HOURLY_WEATHER = build_hourly_schema(WEATHER_MEASURES)
HOURLY_AIR = build_hourly_schema(AIR_MEASURES)

STATIONS = columns(
    id=TEXT,
    name=TEXT,
    distance=DOUBLE,
    generated_at=TEXT,
    name_language=TEXT,
    query_coordinates=TEXT,
    date_retrieved=TEXT,
    city=TEXT,
)

DAILY_WEATHER = columns(
    date=TEXT,
    city=TEXT,
    geohash=TEXT,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    temp_avg=DOUBLE,
    total_precipitation=DOUBLE,
    avg_windspeed=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    date_retrieved=TEXT,
    temp_range=DOUBLE,
)

DAILY_AIR = columns(
    date=TEXT,
    city=TEXT,
    geohash=TEXT,
    pm10_min=DOUBLE,
    pm10_max=DOUBLE,
    pm10_avg=DOUBLE,
    pm2_5_min=DOUBLE,
    pm2_5_max=DOUBLE,
    pm2_5_avg=DOUBLE,
    co_min=DOUBLE,
    co_max=DOUBLE,
    co_avg=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    date_retrieved=TEXT,
    aqi_simplified=DOUBLE,
)

HOUR_PROFILE = columns(
    hour=INT,
    city=TEXT,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    temp_avg=DOUBLE,
    precipitation_avg=DOUBLE,
    windspeed_avg=DOUBLE,
    days_count=LONG,
)

SCORED_FORECAST = columns(
    date=TEXT,
    city=TEXT,
    geohash=TEXT,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    temp_avg=DOUBLE,
    temp_range=DOUBLE,
    total_precipitation=DOUBLE,
    avg_windspeed=DOUBLE,
    pm10_avg=DOUBLE,
    pm2_5_avg=DOUBLE,
    co_avg=DOUBLE,
    aqi_simplified=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    date_retrieved=TEXT,
    health_alert=TEXT,
    allergy_risk=TEXT,
    outdoor_score=LONG,
)

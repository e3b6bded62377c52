"""Feed definitions: each API's query parameters, response schema and conversion to bronze rows.

To add a feed, create a `Feed`, or call `hourly_feed` if its responses have the same structure as the weather API's.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from skyledger.functions.geo import point_text
from skyledger.functions.text import first_localized_name
from skyledger.lake import TableSpec, tables
from skyledger.schemas import (
    AIR_MEASURES,
    DOUBLE,
    TEXT,
    WEATHER_MEASURES,
    columns,
    build_hourly_schema,
)

# Maximum result count and search radius for station API requests.
STATION_LIMIT = 50
STATION_RADIUS_M = 100_000


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines how to request, validate and flatten one type of API response.

    `parameters` builds the query parameters from the columns of a resolved request. `series` lists the
    dotted paths of the payload's arrays, which must have equal lengths and produce one row per index;
    `required` lists the other mandatory fields.

    `to_rows` takes responses with the columns `payload`, `latitude`, `longitude` (the requested coordinates),
    `date_retrieved` and `city`, and returns the columns of `table`, with the requested coordinates in
    `point_column`. It should extract scalar fields from `payload` before exploding the arrays, or Spark may
    copy the whole payload for every row.
    """

    name: str
    parameters: Callable[[], dict[str, Column]]
    payload_schema: StructType
    required: Sequence[str]
    series: Sequence[str]
    to_rows: Callable[[DataFrame], DataFrame]
    table: TableSpec
    point_column: str = "requested_coordinates"


def hourly_feed(
    name: str, measures: Sequence[str], takes_date_range: bool = False
) -> Feed:
    """Build a feed whose responses contain a grid point and parallel arrays of timestamps and measures."""
    hourly_schema = columns(
        time=ArrayType(TEXT), **dict.fromkeys(measures, ArrayType(DOUBLE))
    )
    return Feed(
        name=name,
        parameters=partial(_hourly_parameters, measures, takes_date_range),
        payload_schema=columns(latitude=DOUBLE, longitude=DOUBLE, hourly=hourly_schema),
        required=["latitude", "longitude"],
        series=[f"hourly.{variable}" for variable in hourly_schema.names],
        to_rows=_hourly_rows,
        table=tables.snapshot_table("bronze", name, build_hourly_schema(measures)),
    )


def _hourly_parameters(
    measures: Sequence[str], takes_date_range: bool
) -> dict[str, Column]:
    passthrough_columns = [
        "latitude",
        "longitude",
        *(["start_date", "end_date"] if takes_date_range else []),
    ]
    return {name: F.col(name) for name in passthrough_columns} | {
        "hourly": F.lit(",".join(measures))
    }


def _hourly_rows(answers: DataFrame) -> DataFrame:
    variables = answers.select("payload.hourly.*").columns
    return answers.withColumn(
        "station_coordinates", F.array("payload.latitude", "payload.longitude")
    ).select(
        F.inline(
            F.arrays_zip(
                *(F.col("payload.hourly")[name].alias(name) for name in variables)
            )
        ),
        "station_coordinates",
        F.array("latitude", "longitude").alias("requested_coordinates"),
        "date_retrieved",
        "city",
    )


def _station_parameters() -> dict[str, Column]:
    return {
        "lat": F.col("latitude"),
        "lon": F.col("longitude"),
        "limit": F.lit(STATION_LIMIT),
        "radius": F.lit(STATION_RADIUS_M),
    }


def _station_rows(answers: DataFrame) -> DataFrame:
    localized_name = first_localized_name(F.col("station.name"))
    responses = answers.withColumn("generated_at", F.col("payload.meta.generated"))
    return responses.withColumn("station", F.explode("payload.data")).select(
        "station.id",
        localized_name["value"].alias("name"),
        "station.distance",
        "generated_at",
        localized_name["key"].alias("name_language"),
        point_text(F.col("latitude"), F.col("longitude")).alias("query_coordinates"),
        "date_retrieved",
        "city",
    )


FORECAST = hourly_feed("forecast", WEATHER_MEASURES)
HISTORICAL = hourly_feed("historical", WEATHER_MEASURES, takes_date_range=True)
AIR_QUALITY = hourly_feed("air_quality", AIR_MEASURES)
NEAREST_STATIONS = Feed(
    name="nearest_stations",
    parameters=_station_parameters,
    payload_schema=columns(
        meta=columns(generated=TEXT),
        data=ArrayType(columns(id=TEXT, name=MapType(TEXT, TEXT), distance=DOUBLE)),
    ),
    required=["meta.generated"],
    series=["data"],
    to_rows=_station_rows,
    table=tables.NEAREST_STATIONS,
    point_column="query_coordinates",
)

HOURLY_FEEDS = (FORECAST, HISTORICAL, AIR_QUALITY)
STANDARD_FEEDS = (*HOURLY_FEEDS, NEAREST_STATIONS)

"""Build and validate requests for an extraction run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.geo import is_valid_point
from skyledger.functions.text import normalize_city
from skyledger.functions.times import lookback_start
from skyledger.literals import create_small_df

ACCEPTED = "accepted"


def build_requests(
    spark: SparkSession,
    cities: Sequence[str],
    requested_at: datetime,
    lookback_window_days: int | None = None,
    end_date: date | None = None,
    point: tuple[float, float] | None = None,
) -> DataFrame:
    """Build one request per city. IDs are deterministic, so passing the same arguments resumes the same run."""
    latitude, longitude = point or (None, None)
    rows = [
        (None, requested_at, city, lookback_window_days, end_date, latitude, longitude)
        for city in dict.fromkeys(cities)
    ]
    requests = create_small_df(spark, rows, schemas.RUN_REQUESTS)
    return requests.withColumn("request_id", F.xxhash64(*requests.columns))


def resolve_requests(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve each request's coordinates and archive date range, and add a validation verdict.

    Coordinates in the request override the catalogue's. The verdict is the first of `no_city`,
    `unknown_city`, `bad_point` and `bad_range` that applies, otherwise `accepted`. Invalid requests do not
    raise, so they cannot block the others. The catalogue must have one row per normalised city name.
    """
    city_lookup = catalogue.select(
        F.col("city").alias("lookup_name"),
        F.struct("latitude", "longitude").alias("listed_point"),
    )
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    point = F.when(has_coordinates, F.struct("latitude", "longitude")).otherwise(
        F.col("listed_point")
    )
    end_date = F.coalesce("end_date", F.col("requested_at").cast("date"))
    verdict = (
        F.when(F.col("lookup_name").isNull() | (F.col("lookup_name") == ""), "no_city")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "unknown_city")
        .when(~is_valid_point(F.col("latitude"), F.col("longitude")), "bad_point")
        .when(F.col("lookback_window_days") < 0, "bad_range")
        .otherwise(ACCEPTED)
    )
    return (
        requests.withColumn("lookup_name", normalize_city(F.col("city")))
        .join(city_lookup, "lookup_name", "left")
        .withColumns(
            {
                "latitude": point["latitude"],
                "longitude": point["longitude"],
                "start_date": lookback_start(end_date, F.col("lookback_window_days")),
                "end_date": end_date,
            }
        )
        .withColumn("verdict", verdict)
        .select(*schemas.RESOLVED_REQUESTS.names)
    )


def filter_accepted(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that passed validation."""
    return requests.filter(F.col("verdict") == ACCEPTED)


def filter_rejected(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that failed validation."""
    return requests.filter(F.col("verdict") != ACCEPTED)

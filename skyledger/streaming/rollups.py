"""Incrementally maintain the daily rollups and the scored forecast without recomputing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.lake import Lake, tables
from skyledger.operators.rollups import (
    DAY_KEY,
    air_aggregates,
    aggregate_daily_cells,
    daily_weather,
    select_latest_cells,
    weather_aggregates,
)
from skyledger.operators.scored_forecast import combine_forecast
from skyledger.streaming.runner import CATCH_UP, Pace, read_landing, start_stream

_AIR_ONLY_COLUMNS = {
    field.name: field.dataType
    for field in schemas.DAILY_AIR
    if field not in schemas.DAILY_WEATHER
}

# Retain every grid cell of both feeds, because late-arriving rows can change which cell is selected.
FORECAST_CELLS = tables.cell_table(
    "forecast_cells",
    schemas.extend_schema(
        schemas.DAILY_WEATHER, **_AIR_ONLY_COLUMNS, feed=schemas.TEXT
    ),
    "feed",
)


def start_weather_summary(
    lake: Lake, historical_folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Upsert the daily aggregates affected by incoming archive rows into `silver/weather_summary_cells`."""
    daily = daily_weather(
        read_landing(lake, historical_folder, schemas.HOURLY_WEATHER, pace)
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        lake.table(tables.SUMMARY_CELLS).upsert(batch)

    return start_stream(
        lake, "weather_summary", daily, upsert_batch, [tables.SUMMARY_CELLS], pace
    )


def start_scored_forecast(
    lake: Lake, forecast_folder: str, air_quality_folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Upsert a day's score into the gold table once both feeds cover it, and again whenever either changes.

    The streams are unioned into a single aggregation, so neither blocks the other.
    """
    forecast = read_landing(lake, forecast_folder, schemas.HOURLY_WEATHER, pace)
    air_quality = read_landing(lake, air_quality_folder, schemas.HOURLY_AIR, pace)
    hourly = forecast.withColumn("feed", F.lit("forecast")).unionByName(
        air_quality.withColumn("feed", F.lit("air_quality")), allowMissingColumns=True
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        cells_table = lake.table(FORECAST_CELLS)
        changed_days = cells_table.upsert(batch).rows_written().select(*DAY_KEY)
        latest_cells = select_latest_cells(
            cells_table.read_matching(changed_days), [*DAY_KEY, "feed"]
        )
        weather, air = (
            latest_cells.filter(F.col("feed") == feed)
            for feed in ("forecast", "air_quality")
        )
        lake.table(tables.FORECAST_COMBINED).upsert(
            combine_forecast(weather.drop(*_AIR_ONLY_COLUMNS), air)
        )

    daily = aggregate_daily_cells(
        hourly, [*weather_aggregates(), *air_aggregates()], also_by=["feed"]
    )
    return start_stream(
        lake,
        "scored_forecast",
        daily,
        upsert_batch,
        [FORECAST_CELLS, tables.FORECAST_COMBINED],
        pace,
    )

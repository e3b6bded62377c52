"""Define and refresh derived tables: silver, gold and user-defined."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from skyledger.lake import Lake, TableSpec, WriteResult, tables
from skyledger.operators.quality import faulty_hours
from skyledger.operators.rollups import (
    air_aggregates,
    aggregate_daily_air_quality,
    daily_weather,
    hour_of_day_profile,
    select_latest_cells,
    get_valid_cells,
    preaggregate_cells,
    get_snapshots_with_invalid_rows,
    weather_aggregates,
)
from skyledger.operators.scored_forecast import combine_forecast
from skyledger.operators.selection import Cities, is_all_cities, select_cities
from skyledger.parallel import run_concurrently
from skyledger.scratch import cached


@dataclass(frozen=True)
class Derivation:
    """A derived table: `transform` takes the `inputs` tables of `source_layer`, in order, and returns `target` rows.

    Each city's output must depend only on that city's input. Set `by_day` if the same holds for each of its dates.
    """

    source_layer: str
    inputs: Sequence[str]
    transform: Callable[..., DataFrame]
    target: TableSpec
    by_day: bool = False

    def refresh(self, lake: Lake, cities: Cities = None) -> WriteResult:
        """Recompute the given cities (all by default) and upsert the result on the target's key."""
        inputs = (lake.read(self.source_layer, name, cities) for name in self.inputs)
        return lake.table(self.target).upsert(self.transform(*inputs))


def weather_by_day(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly weather to the silver grain of one row per date and city."""
    return select_latest_cells(daily_weather(hourly))


def air_by_day(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly air quality to the silver grain of one row per date and city."""
    return select_latest_cells(aggregate_daily_air_quality(hourly))


WEATHER_SUMMARY = Derivation(
    "bronze", ["historical"], weather_by_day, tables.WEATHER_SUMMARY, by_day=True
)
WEATHER_FORECAST = Derivation(
    "bronze", ["forecast"], weather_by_day, tables.WEATHER_FORECAST, by_day=True
)
AIR_QUALITY_DAILY = Derivation(
    "bronze", ["air_quality"], air_by_day, tables.AIR_QUALITY_DAILY, by_day=True
)
HOUR_PROFILES = Derivation(
    "bronze", ["historical"], hour_of_day_profile, tables.HOURLY_HISTORICAL_ANALYSIS
)
SILVER = (WEATHER_SUMMARY, WEATHER_FORECAST, AIR_QUALITY_DAILY, HOUR_PROFILES)

GOLD = Derivation(
    "silver",
    ["weather_forecast", "air_quality_daily"],
    combine_forecast,
    tables.FORECAST_COMBINED,
    by_day=True,
)


def refresh_silver(lake: Lake, cities: Cities = None) -> None:
    """Run the transformation job: upsert the four roll-ups and quarantine the rows that cannot be aggregated.

    The daily roll-ups track which snapshots contain invalid rows, so only their partitions are rescanned.
    """
    daily_rollups = [
        (WEATHER_SUMMARY, weather_aggregates()),
        (WEATHER_FORECAST, weather_aggregates()),
        (AIR_QUALITY_DAILY, air_aggregates()),
    ]
    jobs = [
        partial(_refresh_daily_rollup, lake, derivation, aggregates, cities)
        for derivation, aggregates in daily_rollups
    ]
    run_concurrently(lake.spark, [*jobs, partial(HOUR_PROFILES.refresh, lake, cities)])


def refresh_gold(lake: Lake, cities: Cities = None) -> WriteResult:
    """Run the scoring job: upsert the days that have both weather and air quality in silver."""
    return GOLD.refresh(lake, cities)


def _refresh_daily_rollup(
    lake: Lake, derivation: Derivation, aggregates: Sequence[Column], cities: Cities
) -> None:
    (name,), target = derivation.inputs, lake.table(derivation.target)
    with cached(
        preaggregate_cells(lake.read("bronze", name, cities), aggregates)
    ) as preaggregated:
        daily_rows = select_latest_cells(get_valid_cells(preaggregated)).select(
            *target.spec.columns
        )
        quarantine_job = partial(
            _quarantine_invalid_rows,
            lake,
            name,
            get_snapshots_with_invalid_rows(preaggregated),
            cities,
        )
        run_concurrently(
            lake.spark, [partial(target.upsert, daily_rows), quarantine_job]
        )


def _quarantine_invalid_rows(
    lake: Lake, name: str, snapshots: DataFrame, cities: Cities
) -> WriteResult:
    quarantine = lake.table(tables.UNPLACED_HOURS[name])
    invalid_rows = faulty_hours(
        select_cities(lake.open("bronze", name).read(snapshots), cities),
        check_values=False,
    )
    if is_all_cities(cities):
        return quarantine.overwrite(invalid_rows)
    stale_cities = (
        select_cities(quarantine.read_or_empty(), cities).select("city").distinct()
    )
    return quarantine.delete(stale_cities, then_insert=invalid_rows)

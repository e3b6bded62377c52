"""Tests that an incremental refresh matches a full refresh while recomputing only changed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.lake import Lake, tables
from skyledger.plans import derived
from skyledger.plans.incremental import catch_up, refresh_layers_incrementally
from skyledger.schemas import HOURLY_WEATHER, SNAPSHOT_KEY
from tests.support.compare import collect_sorted
from tests.support.failures import power_cut_after
from tests.support.rows import make_df, make_hourly_row, write_parquet


def make_reading(hour: int | str, city: str, day: int, value: float) -> dict:
    return make_hourly_row(
        hour, city, f"2025-12-{day:02d}", temperature_2m=value, pm2_5=value
    )


def write_snapshots(lake: Lake, *rows: dict, specs=(tables.HISTORICAL,)) -> None:
    for spec in specs:
        lake.table(spec).replace(make_df(lake.spark, rows, spec.schema), SNAPSHOT_KEY)


def refresh_weather_summary(lake: Lake) -> list[tuple]:
    return collect_sorted(
        catch_up(lake, derived.WEATHER_SUMMARY).rows_written(),
        "city",
        "date",
        "temp_avg",
    )


@pytest.fixture
def archive(lake, tmp_path):
    """Return a lake with one two-day snapshot for each of two cities and an up-to-date weather summary."""
    path = tmp_path / "historical.parquet"
    write_parquet(
        path,
        [make_reading(hour, city, 2, 10.0) for hour in (0, 47) for city in "ab"],
        HOURLY_WEATHER,
    )
    lake.table(tables.HISTORICAL).attach(str(path))
    assert len(refresh_weather_summary(lake)) == 4
    return lake


def test_recomputes_only_changed_days_using_all_their_snapshots(archive):
    write_snapshots(
        archive, make_reading(24, "a", 3, 20.0), make_reading("n/a", "b", 3, 20.0)
    )
    assert refresh_weather_summary(archive) == [("a", "2025-12-02", 15.0)]
    assert refresh_weather_summary(archive) == []


def test_recomputes_days_removed_by_snapshot_replacement(archive):
    write_snapshots(archive, make_reading(0, "a", 3, 30.0))
    assert refresh_weather_summary(archive) == [("a", "2025-12-01", 20.0)]
    write_snapshots(archive, make_reading(48, "a", 3, 5.0))
    assert refresh_weather_summary(archive) == [
        ("a", "2025-12-01", 10.0),
        ("a", "2025-12-03", 5.0),
    ]


def test_replacing_snapshot_does_not_recompute_other_cities_on_same_day(archive):
    write_snapshots(
        archive, make_reading(0, "a", 2, 1.0), make_reading(47, "a", 2, 2.0)
    )
    archive.table(tables.HISTORICAL).compact()
    assert refresh_weather_summary(archive) == [
        ("a", "2025-12-01", 1.0),
        ("a", "2025-12-02", 2.0),
    ]


def test_update_marks_new_keys_as_stale(archive):
    archive.table(tables.HISTORICAL).update({"city": F.translate("city", "a", "c")})
    assert [row[0] for row in refresh_weather_summary(archive)] == ["c", "c"]


def test_crash_before_checkpoint_loses_no_changes(archive):
    write_snapshots(archive, make_reading(0, "a", 2, 1.0))
    with power_cut_after(1):
        refresh_weather_summary(archive)
    write_snapshots(archive, make_reading(0, "b", 4, 20.0))
    refresh_weather_summary(archive)
    summary = archive.read("silver", "weather_summary").filter("date = '2025-12-01'")
    assert collect_sorted(summary, "city", "temp_avg") == [("a", 1.0), ("b", 15.0)]


def test_incremental_refresh_matches_full_refresh(lake):
    def collect_output_tables() -> list:
        output_specs = (
            *tables.SILVER,
            *tables.UNPLACED_HOURS.values(),
            tables.FORECAST_COMBINED,
        )
        return [collect_sorted(lake.table(spec).read()) for spec in output_specs]

    write_snapshots(
        lake,
        make_reading("stays", "z", 9, 1.0),
        make_reading("is replaced", "b", 2, 1.0),
        specs=tables.HOURLY_BRONZE,
    )
    for day, cities in [(1, "ab"), (2, "bc")]:
        rows = (
            make_reading(24 * day + hour, city, day, 8.0 * day)
            for hour in (0, 24, 25)
            for city in cities
        )
        write_snapshots(
            lake,
            *rows,
            make_reading("n/a", cities[1], day, 1.0),
            specs=tables.HOURLY_BRONZE,
        )
        refresh_layers_incrementally(lake)
    incremental_output = collect_output_tables()
    derived.refresh_silver(lake)
    derived.refresh_gold(lake)
    assert collect_output_tables() == incremental_output

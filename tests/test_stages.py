"""End-to-end batch job tests covering hand-computed results, reruns and recovery from interrupted writes."""

from __future__ import annotations

import json

import pytest

from skyledger.lake import Lake, tables
from skyledger.operators.profiling import compute_table_size
from skyledger.operators.quality import faulty_hours
from skyledger.plans import backlog, daily_run, derived, maintenance
from skyledger.schemas import (
    HOURLY_AIR,
    HOURLY_WEATHER,
    LOCATIONS,
    RESPONSES,
    RUN_REQUESTS,
)
from skyledger.sources.catalogue import built_in_catalogue
from skyledger.sources.feeds import STANDARD_FEEDS
from tests.support.compare import collect_sorted
from tests.support.failures import power_cut_after
from tests.support.rows import BASE_TIME, NAN, make_df, make_hourly_row, make_response

WEATHER_BODY = {
    "latitude": -34.625,
    "longitude": -58.375,
    "hourly": {
        "time": ["2025-12-01T00:00", "2025-12-01T01:00", "2025-12-02T00:00", "n/a"],
        "temperature_2m": [30.0, 32.0, None, 1.0],
        "precipitation": [0.5, 0.25, None, 1.0],
        "windspeed_10m": [10.0, 20.0, None, 1.0],
    },
}
AIR_BODY = {
    "latitude": -34.6,
    "longitude": -58.4,
    "hourly": {
        "time": ["2025-12-01T00:00", "2025-12-01T01:00"],
        "pm10": [30.0, 40.0],
        "pm2_5": [10.0, 15.0],
        "carbon_monoxide": [100.0, 200.0],
    },
}


def run_day(lake: Lake, day: int = 0):
    bodies = {
        "forecast": WEATHER_BODY,
        "historical": WEATHER_BODY,
        "air_quality": AIR_BODY,
    }
    overrides = {"city": "buenos_aires", "minute": day * 24 * 60}
    responses = [
        make_response(i, feed, body=json.dumps(body), **overrides)
        for i, (feed, body) in enumerate(bodies.items())
    ]
    responses += [
        make_response(7, "nearest_stations", **overrides),
        make_response(8, request_id=2, city="atlantis"),
    ]
    requests = [
        {"request_id": 1, "requested_at": BASE_TIME, "city": "buenos_aires"},
        {"request_id": 2, "requested_at": BASE_TIME, "city": "atlantis"},
    ]
    spark = lake.spark
    inputs = (
        make_df(spark, requests, RUN_REQUESTS),
        built_in_catalogue(spark),
        make_df(spark, responses, RESPONSES),
    )
    return daily_run.run_stages(lake, *inputs)


def collect_tables(lake: Lake, specs=tables.CORE) -> dict:
    return {
        f"{spec.layer}/{spec.name}": collect_sorted(lake.table(spec).read())
        for spec in specs
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("finished"))
    run_day(lake)
    return lake


def test_single_run_populates_every_layer(finished):
    location_key = ("buenos_aires", "69y7p8s")
    source_metadata = (-34.625, -58.375, "2025-12-01")
    assert collect_sorted(finished.read("silver", "weather_forecast")) == [
        ("2025-12-01", *location_key, 30, 32, 31, 0.75, 15, *source_metadata, 2),
        (
            "2025-12-02",
            *location_key,
            None,
            None,
            None,
            0,
            None,
            *source_metadata,
            None,
        ),
    ]
    assert collect_sorted(
        finished.read("silver", "hourly_historical_analysis"),
        "hour",
        "temp_avg",
        "days_count",
    ) == [
        (0, 30, 2),
        (1, 32, 1),
    ]
    assert collect_sorted(finished.read("gold", "forecast_combined")) == [
        (
            "2025-12-01",
            *location_key,
            30,
            32,
            31,
            2,
            0.75,
            15,
            35,
            12.5,
            150,
            50,
            *source_metadata,
            "MODERATE_ALERT",
            "MODERATE",
            65,
        )
    ]


def test_invalid_records_are_quarantined_with_reason(finished):
    assert collect_sorted(
        finished.read("quarantine", "requests"), "city", "verdict"
    ) == [("atlantis", "unknown_city")]
    assert collect_sorted(
        finished.read("quarantine", "forecast_unplaced"), "time", "reason"
    ) == [("n/a", "bad_time")]


def test_next_day_run_aggregates_both_snapshots(lake):
    run_day(lake)
    report_df = daily_run.reconcile_rerun(lake, lambda: run_day(lake, day=1))
    assert collect_sorted(
        lake.read("gold", "forecast_combined"), "total_precipitation", "temp_avg"
    ) == [(1.5, 31)]
    assert collect_sorted(report_df) == [
        ("bronze_historical", 4, 8, "CHANGED", False),
        ("gold_forecast_combined", 1, 1, "IDENTICAL", False),
        ("silver_air_quality", 1, 1, "IDENTICAL", False),
        ("silver_weather_summary", 2, 2, "IDENTICAL", False),
    ]


def test_run_interrupted_in_every_stage_matches_uninterrupted_run(lake, finished):
    with power_cut_after(3):
        run_day(lake)
    assert not any(lake.table(spec).exists() for spec in tables.SILVER)
    with power_cut_after(8):
        run_day(lake)
    assert not lake.table(tables.FORECAST_COMBINED).exists()
    run_day(lake)
    with power_cut_after(0):
        derived.refresh_gold(lake)
    specs = [*tables.CORE, *tables.REJECTED, *tables.UNPLACED_HOURS.values()]
    assert collect_tables(lake, specs) == collect_tables(finished, specs)


def test_partial_refresh_leaves_other_cities_unchanged(spark, lake):
    def overwrite_bronze(value: float, times: list) -> None:
        measures = {"temperature_2m": value, "pm2_5": value}
        for spec, cities in [
            (tables.FORECAST, "abc"),
            (tables.HISTORICAL, "a"),
            (tables.AIR_QUALITY, "ab"),
        ]:
            rows = [
                make_hourly_row(time, city, **measures)
                for city in cities
                for time in times
            ]
            lake.table(spec).overwrite(make_df(spark, rows, spec.schema))

    for value, times, cities in [
        (1.0, [0, "n/a"], None),
        (2.0, [0], ["a", "c", "unknown"]),
    ]:
        overwrite_bronze(value, times)
        derived.refresh_silver(lake, cities)
        derived.refresh_gold(lake, cities)
    assert collect_sorted(
        lake.read("gold", "forecast_combined"), "city", "temp_avg"
    ) == [("a", 2.0), ("b", 1.0)]
    assert collect_sorted(lake.read("quarantine", "forecast_unplaced"), "city") == [
        ("b",)
    ]


def test_refresh_rescans_only_partitions_with_invalid_times_or_coordinates(
    spark, lake, monkeypatch
):
    def faulty_hours_spy(hourly_df, check_values):
        rescanned_files.extend(hourly_df.inputFiles())
        return faulty_hours(hourly_df, check_values)

    rescanned_files = []
    monkeypatch.setattr(derived, "faulty_hours", faulty_hours_spy)
    valid_rows = [
        {**make_hourly_row(0, "a"), "date_retrieved": f"2024-03-0{day}"}
        for day in (1, 2, 3)
    ]
    invalid_rows = [
        {**valid_rows[1], "time": "n/a"},
        {**valid_rows[1], "station_coordinates": [float("nan"), 1e300]},
    ]
    for spec in tables.HOURLY_BRONZE:
        lake.table(spec).overwrite(
            make_df(
                spark,
                valid_rows + invalid_rows if spec == tables.FORECAST else valid_rows,
                spec.schema,
            )
        )
    derived.refresh_silver(lake)
    assert rescanned_files and all(
        "/forecast/" in path and "2024-03-02" in path for path in rescanned_files
    )
    assert collect_sorted(lake.read("quarantine", "forecast_unplaced"), "reason") == [
        ("bad_point",),
        ("bad_time",),
    ]
    assert lake.read("quarantine", "historical_unplaced").isEmpty()
    assert collect_sorted(
        lake.read("silver", "weather_forecast"), "city", "date_retrieved"
    ) == [("a", "2024-03-01")]


@pytest.mark.parametrize("writes", [3, 12])
def test_backlog_resumes_without_reloading_completed_feed_days(spark, lake, writes):
    feed_days = [(feed.name, day) for feed in STANDARD_FEEDS for day in range(2)]
    responses = [
        make_response(2 * index + city_index, feed, minute=day * 24 * 60, city=city)
        for index, (feed, day) in enumerate(feed_days)
        for city_index, city in enumerate("ab")
    ]
    with power_cut_after(writes):
        backlog.load_backlog(
            lake, make_df(spark, responses, RESPONSES), days_per_step=1
        )
    completed_keys = set(
        collect_sorted(
            lake.table(backlog.LOAD_PROGRESS).read_or_empty(), *backlog.PROGRESS_KEY
        )
    )
    assert len(completed_keys) < len(feed_days)

    # Shorten the responses of completed feed-days so that reloading one would lose a row per response.
    for response in responses:
        if (response["feed"], str(response["fetched_at"].date())) in completed_keys:
            response["body"] = make_response(0, response["feed"], values=[9.0])["body"]
    progress_df = backlog.load_backlog(
        lake, make_df(spark, responses, RESPONSES), days_per_step=1
    )
    assert collect_sorted(progress_df) == sorted(
        (feed, f"2025-12-0{day + 1}", 2, 2, 4) for feed, day in feed_days
    )
    assert [lake.table(spec).read().count() for spec in tables.BRONZE] == [8] * 4


def test_reload_interrupted_between_writes_completes_on_retry(spark, lake):
    def make_hourly_df(*rows):
        return make_df(
            spark,
            [make_hourly_row(hour, city, temperature_2m=t) for hour, city, t in rows],
            HOURLY_WEATHER,
        )

    def reload():
        maintenance.reload_snapshots(
            lake,
            tables.HISTORICAL,
            make_hourly_df((0, "a", 5.0)),
            [derived.HOUR_PROFILES],
        )

    lake.table(tables.HISTORICAL).append(
        make_hourly_df((0, "a", 1.0), (1, "a", 1.0), (0, "b", 1.0))
    )
    profiles_table = derived.HOUR_PROFILES.refresh(lake).table
    with power_cut_after(1):
        reload()
    reload()
    assert collect_sorted(profiles_table.read(), "city", "hour", "temp_avg") == [
        ("a", 0, 5.0),
        ("a", 1, 1.0),
        ("b", 0, 1.0),
    ]


def test_archiving_keeps_every_row_exactly_once_after_interruption(spark, lake):
    retained_keys = [("a", "2025-12-07"), ("a", "2025-12-20"), ("b", "2025-11-02")]
    expired_keys = [("a", "2025-12-06"), ("a", "2025-12-06"), ("b", "2025-11-01")]
    lake.table(tables.FORECAST).append(
        make_df(
            spark,
            [make_hourly_row(0, *key) for key in retained_keys + expired_keys],
            HOURLY_WEATHER,
        )
    )
    with power_cut_after(1):
        maintenance.archive_snapshots(lake)
    for _ in range(2):
        maintenance.archive_snapshots(lake)
        assert (
            collect_sorted(lake.read("bronze", "forecast"), "city", "date_retrieved")
            == retained_keys
        )
        assert (
            collect_sorted(lake.read("archive", "forecast"), "city", "date_retrieved")
            == expired_keys
        )
    assert lake.table(tables.FORECAST).current().number == 2


def test_merge_spellings_changes_only_city_names(spark, lake):
    rows = [
        make_hourly_row(hour, city, pm10=float(hour))
        for hour, city in enumerate(["a", "A", " a ", "B"])
    ]
    for spec in tables.BRONZE:
        lake.table(spec).append(make_df(spark, rows, spec.schema))
    catalogue_df = make_df(spark, [("a", 0.0, 0.0)], LOCATIONS)
    assert maintenance.merge_spellings(lake, catalogue_df).count() == 4
    expected_df = make_df(
        spark,
        [row | {"city": city} for row, city in zip(rows, "aaab", strict=True)],
        HOURLY_AIR,
    )
    assert collect_sorted(lake.read("bronze", "air_quality")) == collect_sorted(
        expected_df
    )
    assert collect_sorted(maintenance.merge_spellings(lake, catalogue_df)) == [
        ("a", "a", 12, 1, True),
        ("b", "b", 4, 1, False),
    ]


def test_clean_and_quarantined_rows_account_for_all_input(spark, lake):
    valid_rows = [
        make_hourly_row(0, temperature_2m=60.0, precipitation=9000.0),
        make_hourly_row(1, windspeed_10m=NAN),
    ] * 2
    invalid_by_reason = {
        "bad_point": make_hourly_row(2, point=(NAN, 0.0), precipitation=-1.0),
        "bad_time": make_hourly_row(None, point=(91.0, 0.0)),
        "out_of_range": make_hourly_row(3, temperature_2m=60.1),
    }
    for spec in tables.HOURLY_BRONZE:
        lake.table(spec).append(
            make_df(spark, [*valid_rows, *invalid_by_reason.values()], spec.schema)
        )
    maintenance.split_invalid_hours(lake)
    assert collect_sorted(lake.read("clean", "forecast"), "time") == sorted(
        (row["time"],) for row in valid_rows
    )
    expected = [(reason, row["time"]) for reason, row in invalid_by_reason.items()]
    assert (
        collect_sorted(lake.read("quarantine", "forecast"), "reason", "time")
        == expected
    )


def test_compaction_merges_files_and_preserves_rows(spark, lake):
    table = lake.table(tables.FORECAST)
    for hour in range(3):
        table.append(make_df(spark, [make_hourly_row(hour)], HOURLY_WEATHER))
    before_df = table.compact().rows_before()
    assert (len(before_df.inputFiles()), len(table.read().inputFiles())) == (3, 1)
    assert collect_sorted(table.read()) == collect_sorted(before_df)


def test_compaction_skips_unfragmented_partitions(spark, lake):
    table = lake.table(tables.FORECAST)
    for day in ("2025-12-01", "2025-12-02", "2025-12-02"):
        table.append(
            make_df(spark, [make_hourly_row(0, retrieved=day)], HOURLY_WEATHER)
        )
    assert (
        collect_sorted(table.compact().rows_written(), "date_retrieved")
        == [("2025-12-02",)] * 2
    )
    assert table.read().count() == 3


def test_city_count_is_null_without_city_column(spark):
    assert collect_sorted(compute_table_size(spark.range(3))) == [(3, None, 1)]

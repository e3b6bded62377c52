"""Deduplication of overlapping snapshots and the derived time series, checked against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from skyledger.operators import observations, outlook, verification
from skyledger.operators.settling import get_latest_hours, build_version_history
from skyledger.queries.hourly import climate_period_summary
from skyledger.schemas import AIR_MEASURES, HOURLY_AIR, HOURLY_WEATHER
from tests.support.compare import collect_sorted
from tests.support.rows import BASE_TIME, NAN, make_df, make_hourly_row, write_extracts


def timestamp_at(hour: int) -> datetime:
    return BASE_TIME + timedelta(hours=hour)


def series(spark, measure: str, values_by_hour: dict[int, float]):
    """Build a deduplicated hourly series for one city from values keyed by hour offset."""
    rows = [
        make_hourly_row(hour, **{measure: value})
        for hour, value in values_by_hour.items()
    ]
    if measure in AIR_MEASURES:
        return get_latest_hours(make_df(spark, rows, HOURLY_AIR), AIR_MEASURES)
    return get_latest_hours(make_df(spark, rows, HOURLY_WEATHER))


def test_each_measure_uses_mean_of_its_latest_valid_snapshot(spark):
    rows = [
        make_hourly_row(
            0, retrieved="2025-12-01", temperature_2m=1.0, precipitation=1.0
        ),
        *[
            make_hourly_row(
                0, retrieved="2025-12-02", temperature_2m=10.0, precipitation=NAN
            )
        ]
        * 2,
        make_hourly_row(
            "2025-12-01T00:59",
            retrieved="2025-12-02",
            point=(NAN, 0.0),
            temperature_2m=40.0,
        ),
        make_hourly_row(
            0, retrieved="2025-12-03", temperature_2m=-999.0, precipitation=-1.0
        ),
        make_hourly_row(1, temperature_2m=60.1),
        make_hourly_row("2025-12-01T24:00", temperature_2m=5.0),
    ]
    assert collect_sorted(get_latest_hours(make_df(spark, rows, HOURLY_WEATHER))) == [
        ("a", BASE_TIME, 20.0, 1.0, None, 2)
    ]


def test_hourly_timestamps_are_preserved_across_unix_epoch(spark):
    start_hour = (datetime(1969, 12, 31) - BASE_TIME) // timedelta(hours=1)
    values_by_hour = {start_hour + offset: float(offset) for offset in range(48)}
    latest_df = series(spark, "temperature_2m", values_by_hour)
    assert collect_sorted(latest_df, "hour_start", "temperature_2m") == [
        (timestamp_at(hour), value) for hour, value in values_by_hour.items()
    ]


def test_previous_version_skips_snapshots_missing_the_hour(spark):
    readings = [(0, 1, 1.0), (1, 2, 2.0), (0, 3, 3.0), (1, 3, 4.0)]
    rows = [
        make_hourly_row(hour, retrieved=f"2025-12-0{day}", temperature_2m=value)
        for hour, day, value in readings
    ]
    versions_df = build_version_history(
        make_df(spark, rows, HOURLY_WEATHER), "temperature_2m"
    )
    assert collect_sorted(versions_df, "temperature_2m", "previous") == [
        (1.0, None),
        (2.0, None),
        (3.0, 1.0),
        (4.0, 2.0),
    ]


def test_pairing_requires_observation_and_non_negative_lead_time(spark):
    forecast_df = make_df(
        spark,
        [make_hourly_row(hour, temperature_2m=1.0) for hour in (-1, 0, 1, 24)],
        HOURLY_WEATHER,
    )
    observed_df = make_df(
        spark,
        [make_hourly_row(hour, precipitation=2.0) for hour in (-1, 0, 2, 24)],
        HOURLY_WEATHER,
    )
    pairs_df = verification.pair_with_observations(forecast_df, observed_df)
    assert collect_sorted(
        pairs_df,
        "hour_start",
        "lead_days",
        "forecast_temp",
        "observed_temp",
        "observed_precipitation",
    ) == [
        (timestamp_at(0), 0, 1.0, None, 2.0),
        (timestamp_at(24), 1, 1.0, None, 2.0),
    ]


def test_interpolates_six_hour_gap_but_not_seven(spark):
    filled_df = observations.fill_temperature_gaps(
        series(spark, "temperature_2m", {0: 0.0, 7: 14.0, 15: 1.0})
    )
    assert [row[2:] for row in collect_sorted(filled_df)] == [
        (0.0, "observed"),
        *((2.0 * hour, "interpolated") for hour in range(1, 7)),
        (14.0, "observed"),
        *[(None, "missing")] * 7,
        (1.0, "observed"),
    ]


def test_backfill_requests_each_incomplete_day_once_in_bounded_date_ranges(spark):
    readings = dict.fromkeys([20, 22, *range(74, 125), 126], 1.0)
    gaps_df = observations.find_temperature_gaps(
        series(spark, "temperature_2m", readings)
    )
    assert collect_sorted(
        observations.build_backfill_requests(gaps_df, days_per_request=3)
    ) == [
        ("a", date(2025, 12, 3), 2, 50),
        ("a", date(2025, 12, 4), 0, 2),
        ("a", date(2025, 12, 6), 0, 1),
    ]


def test_stuck_sensor_run_spans_midnight_but_ends_at_missing_hour(spark):
    readings = dict.fromkeys([*range(21, 27), *range(28, 33)], 5.0)
    runs_df = observations.detect_stuck_temperatures(
        series(spark, "temperature_2m", readings)
    )
    assert collect_sorted(runs_df) == [
        ("a", timestamp_at(21), timestamp_at(26), 6, 5.0)
    ]


def test_gap_over_six_hours_starts_new_rain_event(spark):
    events_df = observations.sessionize_rain_events(
        series(spark, "precipitation", {0: 1.0, 3: 0.0, 6: 2.5, 13: 0.5})
    )
    assert collect_sorted(events_df) == [
        ("a", timestamp_at(0), timestamp_at(6), 2, 3.5, 2.5),
        ("a", timestamp_at(13), timestamp_at(13), 1, 0.5, 0.5),
    ]


def test_missing_hours_do_not_extend_rolling_mean_window(spark):
    readings = {hour: float(hour) for hour in (0, 1, 2, 3, 4, 5, 8, 12)}
    rolling_df = outlook.compute_rolling_pollution(
        series(spark, "carbon_monoxide", readings)
    )
    assert collect_sorted(rolling_df.dropna(subset="co_8h"), "hour_start", "co_8h") == [
        (timestamp_at(5), 15 / 6),
        (timestamp_at(8), 23 / 6),
    ]


def test_hours_with_only_wind_count_as_observed(spark, tmp_path):
    rows = [
        make_hourly_row(0, temperature_2m=5.0),
        make_hourly_row(24, windspeed_10m=3.0),
        make_hourly_row(0, "b", windspeed_10m=3.0),
    ]
    summary_df = climate_period_summary(
        spark, write_extracts(tmp_path, historical=rows)
    )
    assert (
        collect_sorted(summary_df, "city", "days_count")
        == [("a", 2)] * 3 + [("b", 1)] * 3
    )
